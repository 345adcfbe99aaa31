"""DuckDB reference queries for ``steps``, each named after the function it mirrors."""

from tallyhouse.plans.property.queries_sql import (
    CLEANING,
    COLUMNS,
    LOADING,
    OWNER_ADDRESS_SPLIT,
    PROPERTY_ADDRESS_SPLIT,
    PROPERTY_CLEANING_CHECKS,
    SALE_DATE,
    STANDARD_FLAG,
    fold,
    build_loading_ctes,
)
from tallyhouse.plans.property.schema import RAW_COLUMNS

DELIVERED_TEXT = f"""{build_loading_ctes("ltrim(csv_text, chr(13) || chr(10))")}
SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in RAW_COLUMNS)} FROM records"""

TYPED_RECORDS = f"{LOADING} SELECT * FROM typed"

ACCEPTED_RECORDS = f"{LOADING} SELECT * FROM accepted"

DECLARED_TABLE = WORKING_COPY = f"SELECT {COLUMNS} FROM property_sales"

PRICE_OVERVIEW = """
SELECT uniqueid, saleprice, landvalue::BIGINT + buildingvalue AS assessed FROM property_sales"""

SALES_WITHOUT_ADDRESS = """
SELECT uniqueid, parcelid FROM property_sales WHERE coalesce(propertyaddress, '') = ''"""

WIDENED_SALES = """
SELECT *, NULL::DATE AS newsaledate,
       NULL::TEXT AS newpropertyaddress, NULL::TEXT AS newpropertycity,
       NULL::TEXT AS newowneraddress, NULL::TEXT AS newownercity, NULL::TEXT AS newownerstate
FROM property_sales"""

RESPELLED_SALES = (
    f"SELECT * REPLACE ({STANDARD_FLAG} AS soldasvacant) FROM property_sales"
)

NARROWED_SALES = """
SELECT * EXCLUDE (propertyaddress, saledate, owneraddress, taxdistrict) FROM property_sales"""

STREETS_AND_CITIES = f"SELECT * EXCLUDE (lost_text) FROM ({PROPERTY_ADDRESS_SPLIT})"

MAIL_ADDRESS_COLUMNS = f"""
SELECT * FROM (SELECT uniqueid FROM property_sales)
LEFT JOIN ({OWNER_ADDRESS_SPLIT}) USING (uniqueid)"""

MAIL_ADDRESS_PIECES = """
SELECT uniqueid, generate_subscripts(pieces, 1)::INTEGER AS piece_no,
       ltrim(unnest(pieces), ' ') AS piece
FROM (SELECT uniqueid, string_split(owneraddress, ',') AS pieces
      FROM property_sales WHERE owneraddress <> '')"""

MAIL_ADDRESS_ENDS = """
SELECT uniqueid, regexp_extract(owneraddress, '^[^,]*(,[^,]*)?') AS street_and_city,
       split_part(owneraddress, ',', -1) AS last_piece
FROM property_sales"""

MAIL_LOCALITIES = """
SELECT uniqueid, length(owneraddress)::INTEGER AS address_length,
       ltrim(replace(regexp_replace(owneraddress, '^[^,]*,', ''), ',', ''), ' ') AS locality
FROM property_sales"""

NAMED_OWNERS = f"{CLEANING} SELECT uniqueid, ownername FROM blanked"

CONTACT_ADDRESSES = f"""{CLEANING}
SELECT uniqueid, coalesce(owneraddress, propertyaddress) AS contact_address FROM blanked"""

SALE_DATES = f"SELECT uniqueid, {SALE_DATE} AS newsaledate FROM property_sales"

STANDARD_FLAGS = (
    f"SELECT uniqueid, soldasvacant, {STANDARD_FLAG} AS flag FROM property_sales"
)

SALES_PER_FLAG = f"""{CLEANING}
SELECT min(b.soldasvacant) AS soldasvacant, count(*) AS count
FROM blanked b GROUP BY {fold("b.soldasvacant")}"""

SALES_PER_STANDARD_FLAG = f"""{CLEANING}
SELECT min({STANDARD_FLAG}) AS flag, count(*) AS count
FROM blanked GROUP BY {fold(STANDARD_FLAG)}"""

FILLED_SALES = f"{CLEANING} SELECT * FROM filled"

NUMBERED_SALES = f"{CLEANING} SELECT uniqueid, row_num FROM numbered"

DUPLICATE_IDS = f"{CLEANING} SELECT uniqueid FROM numbered WHERE uniqueid <> kept_id"

DEDUPLICATED_SALES = f"{CLEANING} SELECT * FROM deduplicated"

RAW_WITHOUT_DUPLICATES = (
    f"{CLEANING} SELECT * FROM property_sales SEMI JOIN clean USING (uniqueid)"
)

FINAL_CHECKS = f"""
SELECT check_name, violations FROM ({PROPERTY_CLEANING_CHECKS}) WHERE stage = 'deduplicated'"""
