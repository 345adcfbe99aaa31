"""Schema and constraints for the property sales table."""

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Field order matches the source CSV files.
RAW_SCHEMA = StructType(
    [
        StructField("uniqueid", LongType(), nullable=False),
        StructField("parcelid", StringType(), nullable=False),
        StructField("landuse", StringType()),
        StructField("propertyaddress", StringType()),
        StructField("saledate", StringType()),
        StructField("saleprice", IntegerType()),
        StructField("legalreference", StringType()),
        StructField("soldasvacant", StringType()),
        StructField("ownername", StringType()),
        StructField("owneraddress", StringType()),
        StructField("acreage", FloatType()),
        StructField("taxdistrict", StringType()),
        StructField("landvalue", IntegerType()),
        StructField("buildingvalue", IntegerType()),
        StructField("totalvalue", IntegerType()),
        StructField("yearbuilt", IntegerType()),
        StructField("bedrooms", IntegerType()),
        StructField("fullbath", IntegerType()),
        StructField("halfbath", IntegerType()),
    ]
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)
REQUIRED_COLUMNS = tuple(field.name for field in RAW_SCHEMA if not field.nullable)
MEASURES = tuple(
    f.name for f in RAW_SCHEMA if f.nullable and f.dataType != StringType()
)
MAX_PARCEL_LENGTH = 20

# Deduplication key: rows that match on all of these columns represent the same sale.
SALE_KEY = (
    "parcelid",
    "propertyaddress",
    "saleprice",
    "saledate",
    "legalreference",
    "acreage",
    "yearbuilt",
    "bedrooms",
    "fullbath",
    "halfbath",
)

# Maps abbreviated sold-as-vacant flags to their standard values.
VACANCY_FLAG_MAPPING = {"Y": "Yes", "N": "No"}

# Columns added and dropped during cleaning.
PROPERTY_PARTS = ("newpropertyaddress", "newpropertycity")
OWNER_PARTS = ("newowneraddress", "newownercity", "newownerstate")
DROPPED_COLUMNS = ("propertyaddress", "saledate", "owneraddress", "taxdistrict")
