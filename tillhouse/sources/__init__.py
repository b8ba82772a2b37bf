"""Where extract rows come from: the landing-folder listing and the extract rows.

``landing`` decides which delivered files a load reads and checks their headers;
``extract`` returns the rows of the chosen files; ``csv_folder`` reads a real
folder of delivered CSV files into the same 40 text columns.
"""
