"""The extract contract: the 40 source columns, their staged types and limits.

Every extract file carries the 39 sale columns below in any order; the load adds
``SourceFile``, the base name of the delivery file.  Column names keep the
source spelling ``LoyalityProgramID``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 39 columns every extract file must carry, in staging order, then the
# lineage column added by the load.
SALE_COLUMNS = [
    "OrderDate", "OrderID", "StoreID", "CustomerID", "ProductID", "Quantity",
    "OrderAmount", "DiscountAmount", "ShippingCost", "TotalAmount",
    "StoreName", "StoreType", "StoreOpeningDate", "StoreAddress", "StoreCity",
    "StoreState", "StoreZipCode", "StoreCountry", "StoreRegion", "StoreManagerName",
    "FirstName", "LastName", "Gender", "DOB", "Email", "CustomerAddress", "CustomerCity",
    "CustomerState", "CustomerZipCode", "CustomerCountry", "LoyalityProgramID",
    "ProductName", "Category", "Brand", "UnitPrice",
    "ProgramName", "TierLevel", "PointsMultiplier", "AnnualFee",
]
SOURCE_FILE = "SourceFile"
EXTRACT_COLUMNS = SALE_COLUMNS + [SOURCE_FILE]

# Numeric text columns and the decimal type each is staged as.  Quantity is
# truncated to a whole number and staged as int.
NUMERIC_COLUMNS = [
    "Quantity", "OrderAmount", "DiscountAmount", "ShippingCost", "TotalAmount",
    "UnitPrice", "PointsMultiplier", "AnnualFee",
]
MONEY = T.DecimalType(18, 2)
MULTIPLIER = T.DecimalType(9, 2)
NUMERIC_TYPES = {
    "Quantity": T.IntegerType(),
    "OrderAmount": MONEY,
    "DiscountAmount": MONEY,
    "ShippingCost": MONEY,
    "TotalAmount": MONEY,
    "UnitPrice": MONEY,
    "PointsMultiplier": MULTIPLIER,
    "AnnualFee": MONEY,
}
# Largest number of integer digits a cleaned value may have before it is out of
# range for its staged decimal type.
INTEGER_DIGITS = {"PointsMultiplier": 7}
DEFAULT_INTEGER_DIGITS = 16

# Date text columns, read day first.
DATE_COLUMNS = ["OrderDate", "StoreOpeningDate", "DOB"]

# Identifier columns: trailing spaces are removed when staged.
ID_COLUMNS = ["OrderID", "StoreID", "CustomerID", "ProductID", "LoyalityProgramID"]
# Those that name a row of a dimension.
REFERENCE_COLUMNS = ["StoreID", "CustomerID", "ProductID", "LoyalityProgramID"]

TEXT_COLUMNS = [c for c in EXTRACT_COLUMNS if c not in NUMERIC_COLUMNS and c not in DATE_COLUMNS]

# Character limits of the staged text columns.
TEXT_LIMITS = {
    "OrderID": 50, "StoreID": 50, "CustomerID": 50, "ProductID": 50, "LoyalityProgramID": 50,
    "StoreZipCode": 20, "CustomerZipCode": 20, "Gender": 20,
    "StoreRegion": 50, "TierLevel": 50,
    "StoreType": 100, "StoreCity": 100, "StoreState": 100, "StoreCountry": 100,
    "CustomerCity": 100, "CustomerState": 100, "CustomerCountry": 100,
    "FirstName": 100, "LastName": 100, "Category": 100, "Brand": 100,
    "StoreName": 255, "StoreAddress": 255, "StoreManagerName": 255, "Email": 255,
    "CustomerAddress": 255, "ProductName": 255, "ProgramName": 255, "SourceFile": 255,
}


def staged_type(name: str) -> T.DataType:
    if name in NUMERIC_TYPES:
        return NUMERIC_TYPES[name]
    if name in DATE_COLUMNS:
        return T.DateType()
    return T.StringType()


def staging_schema() -> T.StructType:
    """Typed staging schema; text fields carry their length limit as metadata."""
    fields = []
    for name in EXTRACT_COLUMNS:
        meta = {"max_length": TEXT_LIMITS[name]} if name in TEXT_LIMITS else {}
        fields.append(T.StructField(name, staged_type(name), True, meta))
    return T.StructType(fields)


def raw_schema() -> T.StructType:
    """All 40 extract columns as text, the way files are read."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in EXTRACT_COLUMNS])


# Attribute groups of the dimensions, in output column order.
STORE_ATTRIBUTES = [
    "StoreName", "StoreType", "StoreOpeningDate", "StoreAddress", "StoreCity", "StoreState",
    "StoreZipCode", "StoreCountry", "StoreRegion", "StoreManagerName",
]
CUSTOMER_ATTRIBUTES = [
    "FirstName", "LastName", "Gender", "DOB", "Email", "CustomerAddress", "CustomerCity",
    "CustomerState", "CustomerZipCode", "CustomerCountry", "LoyalityProgramID",
]
# What identifies a customer as a person.
PERSONAL_COLUMNS = [c for c in CUSTOMER_ATTRIBUTES if c != "LoyalityProgramID"]
PRODUCT_ATTRIBUTES = ["ProductName", "Category", "Brand", "UnitPrice"]
LOYALTY_COLUMNS = ["LoyalityProgramID", "ProgramName", "TierLevel", "PointsMultiplier", "AnnualFee"]

FACT_COLUMNS = [
    "SalesID", "DateKey", "StoreID", "CustomerID", "ProductID", "LoyalityProgramID",
    "Quantity", "OrderAmount", "DiscountAmount", "ShippingCost", "TotalAmount",
    "SourceFile", "OrderID", "Year",
]
