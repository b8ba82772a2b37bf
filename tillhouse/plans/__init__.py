"""The warehouse tables, their checks and the reporting queries, as DataFrame plans.

Every function takes and returns DataFrames, so one lazy plan runs from the
extract rows to the answer and Catalyst prunes, pushes down and fuses it.
"""
