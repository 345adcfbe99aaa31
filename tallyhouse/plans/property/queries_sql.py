"""DuckDB reference queries for the jobs in ``queries``, each named after its job.

The queries favour clarity over performance and expect each input table to be registered as a view.
"""

from tallyhouse.plans.property.schema import MEASURES, RAW_COLUMNS


def fold(text: str) -> str:
    """Return SQL that normalizes ``text`` for case- and accent-insensitive comparison."""
    return f"lower(strip_accents({text}))"


COLUMNS = ", ".join(RAW_COLUMNS)

_BLANKS = {name: "0" if name in MEASURES else "''" for name in RAW_COLUMNS[2:]}
_NUMBER_TYPES = {
    "uniqueid": "BIGINT",
    **dict.fromkeys(MEASURES, "INTEGER"),
    "acreage": "FLOAT",
}
_SAME_SALE = f"""{fold("parcelid")}, {fold("propertyaddress")}, saleprice, {fold("saledate")},
    {fold("legalreference")}, acreage, yearbuilt, bedrooms, fullbath, halfbath"""

STANDARD_FLAG = f"""CASE {fold("soldasvacant")}
    WHEN 'y' THEN 'Yes' WHEN 'n' THEN 'No' ELSE soldasvacant END"""

SALE_DATE = """CASE WHEN regexp_full_match(saledate, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
        AND saledate NOT LIKE '%0000'
    THEN try_strptime(saledate, '%B %d, %Y')::DATE END"""


def build_cleaning_ctes(source: str) -> str:
    """Build the CTEs for each stage of cleaning ``source``, ending with ``clean``."""
    return f"""
blanked AS (
    SELECT uniqueid, parcelid, {", ".join(f"nullif({c}, {b}) AS {c}" for c, b in _BLANKS.items())}
    FROM {source}
),
filled AS (
    SELECT * REPLACE (coalesce(propertyaddress, arg_min(propertyaddress, uniqueid)
        FILTER (propertyaddress IS NOT NULL)
        OVER (PARTITION BY {fold("parcelid")})) AS propertyaddress)
    FROM blanked
),
numbered AS (
    SELECT *, row_number() OVER (sale ORDER BY uniqueid) AS row_num,
           min(uniqueid) OVER sale AS kept_id, count(*) OVER sale AS group_size
    FROM filled WINDOW sale AS (PARTITION BY {_SAME_SALE})
),
deduplicated AS (SELECT {COLUMNS} FROM numbered WHERE row_num = 1),
clean AS (
    SELECT * EXCLUDE (propertyaddress, saledate, owneraddress, taxdistrict)
             REPLACE ({STANDARD_FLAG} AS soldasvacant),
           {SALE_DATE} AS newsaledate,
           split_part(propertyaddress, ',', 1) AS newpropertyaddress,
           split_part(propertyaddress, ',', -1) AS newpropertycity,
           ltrim(split_part(owneraddress, ',', 1), ' ') AS newowneraddress,
           ltrim(split_part(owneraddress, ',', 2), ' ') AS newownercity,
           ltrim(split_part(owneraddress, ',', 3), ' ') AS newownerstate
    FROM deduplicated
)"""


def _number(col_name: str) -> str:
    pattern = (
        r" *[+-]?[0-9]+(\.[0-9]+)? *" if col_name == "acreage" else " *[+-]?[0-9]+ *"
    )
    cast_expr = f"try_cast(trim({col_name}) AS {_NUMBER_TYPES[col_name]})"
    return f"CASE WHEN regexp_full_match({col_name}, '{pattern}') THEN {cast_expr} END"


def build_loading_ctes(text: str) -> str:
    """Build the CTEs for each stage of loading the CSV in ``text``, ending with ``accepted``."""
    # A newline ends a record only outside quotes, i.e. after an even number of quote characters.
    return rf"""
WITH texts AS (
    SELECT file_id, file_name, list_filter(
        list_transform(regexp_extract_all({text}, '(?:"[^"]*"|[^"\n])*\n?')[2:],
                       lambda line: regexp_replace(line, '\r?\n$', '')),
        lambda line: line <> '') AS lines
    FROM property_files
),
split AS (
    SELECT file_id, file_name, record_no::INTEGER AS record_no, list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
        lambda f: nullif(nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '\N'), 'NULL')
    ) AS fields
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no FROM texts)
),
records AS (
    SELECT file_id, file_name, record_no,
           {", ".join(f"fields[{n}] AS {name}" for n, name in enumerate(RAW_COLUMNS, 1))}
    FROM split
),
typed AS (
    SELECT * REPLACE ({", ".join(f"{_number(c)} AS {c}" for c in _NUMBER_TYPES)}) FROM records
),
accepted AS (
    SELECT * FROM typed WHERE uniqueid IS NOT NULL AND length(parcelid) <= 20
    QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY file_id, record_no) = 1
)"""


CLEANING = "WITH" + build_cleaning_ctes("property_sales")
LOADING = build_loading_ctes("csv_text")

PROPERTY_LOAD = f"{LOADING} SELECT {COLUMNS} FROM accepted"

_BAD_NUMBERS = " UNION ALL ".join(
    f"""SELECT file_id, record_no, '{name}', 'bad_number', {name} FROM judged
    WHERE problem IS NULL AND {name} <> '' AND {_number(name)} IS NULL"""
    for name in MEASURES
)

PROPERTY_LOAD_REJECTS = f"""{LOADING},
judged AS (
    SELECT r.*, CASE WHEN t.uniqueid IS NULL THEN 'bad_id'
                     WHEN r.parcelid IS NULL THEN 'null_parcel'
                     WHEN length(r.parcelid) > 20 THEN 'long_parcel'
                     WHEN a.uniqueid IS NULL THEN 'repeated_id' END AS problem
    FROM records r JOIN typed t USING (file_id, record_no)
    LEFT JOIN accepted a USING (file_id, record_no)
)
SELECT file_id, record_no, if(problem LIKE '%parcel', 'parcelid', 'uniqueid') AS column_name,
       problem, nullif(if(problem LIKE '%parcel', parcelid, uniqueid), '') AS raw_value
FROM judged WHERE problem IS NOT NULL
UNION ALL {_BAD_NUMBERS}"""

PROPERTY_LOAD_SUMMARY = f"""
WITH counted AS ({LOADING} SELECT file_id, count(*) AS n FROM records GROUP BY file_id)
SELECT file_id, coalesce(n, 0) AS records,
       records - count(*) FILTER (problem <> 'bad_number') AS loaded,
       count(*) FILTER (problem IN ('bad_id', 'null_parcel', 'long_parcel')) AS rejected,
       count(*) FILTER (problem = 'repeated_id') AS repeated,
       count(*) FILTER (problem = 'bad_number') AS bad_numbers
FROM property_files LEFT JOIN counted USING (file_id)
LEFT JOIN ({PROPERTY_LOAD_REJECTS}) USING (file_id)
GROUP BY file_id, n"""

PROPERTY_CLEAN = CLEAN_SALES = f"{CLEANING} SELECT * FROM clean"

PROPERTY_FILES_TO_CLEAN_TABLE = (
    f"{LOADING}, {build_cleaning_ctes('accepted')} SELECT * FROM clean"
)

PROPERTY_BLANKS_TO_NULL = BLANKED_SALES = f"{CLEANING} SELECT * FROM blanked"

PROPERTY_CLEANING_CHECKS = f"""{CLEANING},
staged AS (
    SELECT *, row_number() OVER (PARTITION BY stage, {_SAME_SALE}) > 1 AS repeats
    FROM (SELECT 'blanked' AS stage, * FROM blanked
          UNION ALL SELECT 'filled', * FROM filled
          UNION ALL SELECT 'deduplicated', * FROM deduplicated)
)
SELECT stage, check_name, count(uniqueid) AS rows_checked,
       count(uniqueid) FILTER (if(check_name = 'duplicate_sale', repeats, propertyaddress IS NULL))
           AS violations,
       violations = 0 AS passed
FROM (SELECT stage, unnest(['missing_address', 'duplicate_sale']) AS check_name
      FROM unnest(['blanked', 'filled', 'deduplicated']) stages(stage))
LEFT JOIN staged USING (stage)
GROUP BY stage, check_name"""

SALE_DATE_PARSE = f"""
SELECT uniqueid, saledate, {SALE_DATE} AS newsaledate,
       CASE WHEN coalesce(saledate, '') = '' THEN 'blank'
            WHEN newsaledate IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM property_sales"""

SALE_DATE_REPAIR = rf"""
WITH readings AS (
    SELECT uniqueid, saledate, {fold("nullif(legalreference, '')")} AS deed, {SALE_DATE} AS day,
           try_strptime(trim(regexp_replace(saledate, '[\s,.]+', ' ', 'g')),
                        ['%B %d %Y', '%b %d %Y', '%Y-%m-%d'])::DATE AS own
    FROM property_sales
),
deeds AS (SELECT deed, min(day) AS agreed FROM readings GROUP BY 1 HAVING count(DISTINCT day) = 1)
SELECT uniqueid, saledate, coalesce(own, agreed) AS proposed_date,
       CASE WHEN own IS NOT NULL THEN 'own_text' WHEN agreed IS NOT NULL THEN 'same_deed' END
           AS source
FROM readings LEFT JOIN deeds USING (deed) WHERE day IS NULL"""

ADDRESS_FILL_CANDIDATES = f"""{CLEANING}
SELECT lacking.uniqueid, lacking.parcelid, min(sibling.uniqueid) AS donor_id,
       arg_min(sibling.propertyaddress, sibling.uniqueid) AS candidate, count(*) AS sibling_count
FROM (SELECT * FROM blanked WHERE propertyaddress IS NULL) lacking
JOIN blanked sibling ON {fold("sibling.parcelid")} = {fold("lacking.parcelid")}
WHERE sibling.uniqueid <> lacking.uniqueid
GROUP BY lacking.uniqueid, lacking.parcelid, {fold("sibling.propertyaddress")}"""

ADDRESS_FILL = f"""{CLEANING}
SELECT uniqueid, f.parcelid, f.propertyaddress,
       CASE WHEN b.propertyaddress IS NOT NULL THEN 'present'
            WHEN f.propertyaddress IS NOT NULL THEN 'filled' ELSE 'unfilled' END AS status,
       CASE WHEN b.propertyaddress IS NULL THEN min(uniqueid) FILTER (b.propertyaddress IS NOT NULL)
            OVER (PARTITION BY {fold("b.parcelid")}) END AS donor_id
FROM blanked b JOIN filled f USING (uniqueid)"""

SIBLING_ADDRESS_PAIRS = f"""{CLEANING},
spelled AS (
    SELECT uniqueid, min(parcelid) OVER (PARTITION BY {fold("parcelid")}) AS parcel,
           min(propertyaddress) OVER (PARTITION BY {fold("parcelid")}, {fold("propertyaddress")})
               AS address
    FROM filled
),
holders AS (SELECT parcel, address, min(uniqueid) AS low, max(uniqueid) AS high
            FROM spelled GROUP BY ALL)
SELECT parcel AS parcelid, a.address AS address_a, b.address AS address_b
FROM holders a JOIN holders b USING (parcel) WHERE a.low <> b.high"""

PARCEL_ADDRESS_CONFLICTS = f"""{CLEANING},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY {fold("parcelid")}, {fold("propertyaddress")}) AS holders,
           count(*) FILTER (propertyaddress IS NULL) OVER (PARTITION BY {fold("parcelid")}) AS gaps
    FROM blanked
)
SELECT min(uniqueid) AS donor_id, arg_min(c.parcelid, uniqueid) AS parcelid,
       arg_min(propertyaddress, uniqueid) AS donor_address,
       count(DISTINCT {fold("propertyaddress")}) AS address_count, max(gaps) AS missing_count,
       first(propertyaddress ORDER BY holders DESC, uniqueid) AS majority_address,
       max(holders) AS majority_count,
       {fold("donor_address")} = {fold("majority_address")} AS donor_is_majority
FROM counted c WHERE propertyaddress IS NOT NULL
GROUP BY {fold("c.parcelid")} HAVING address_count > 1"""

PROPERTY_ADDRESS_SPLIT = f"""{CLEANING}
SELECT uniqueid, propertyaddress, pieces[1] AS newpropertyaddress, pieces[-1] AS newpropertycity,
       CASE WHEN len(pieces) > 2 THEN array_to_string(pieces[2:-2], ',') END AS lost_text
FROM (SELECT *, string_split(propertyaddress, ',') AS pieces FROM blanked)"""

OWNER_ADDRESS_SPLIT = """
SELECT uniqueid, owneraddress, pieces[1] AS newowneraddress, pieces[2] AS newownercity,
       pieces[3] AS newownerstate
FROM (SELECT *, [ltrim(p, ' ') FOR p IN string_split(owneraddress || ',,', ',')] AS pieces
      FROM property_sales WHERE owneraddress <> '')"""

VACANT_FLAG_COUNTS = f"""{CLEANING}
SELECT stage,
       row_number() OVER (PARTITION BY stage ORDER BY count(*), min(flag) NULLS FIRST)::INTEGER
           AS position,
       min(flag) AS soldasvacant, count(*) AS sale_count
FROM (SELECT 'before' AS stage, soldasvacant AS flag FROM blanked
      UNION ALL SELECT 'after', {STANDARD_FLAG} FROM blanked)
GROUP BY stage, {fold("flag")}"""

DUPLICATE_SALES = f"""{CLEANING}
SELECT n.uniqueid, n.kept_id, n.row_num, n.group_size,
       {fold("n.ownername")} IS DISTINCT FROM {fold("kept.ownername")}
       OR {fold("n.owneraddress")} IS DISTINCT FROM {fold("kept.owneraddress")} AS owner_differs
FROM numbered n JOIN filled kept ON kept.uniqueid = n.kept_id WHERE n.row_num > 1"""

_BLANKED_COUNTS = " UNION ALL ".join(
    f"SELECT 'blanked', '{name}', count(*) FROM property_sales WHERE {name} = {blank}"
    for name, blank in _BLANKS.items()
)

CLEANING_CHANGE_AUDIT = f"""{CLEANING}
SELECT 'date_unreadable' AS rule, 'saledate' AS column_name, count(saledate) AS affected_rows
FROM blanked WHERE {SALE_DATE} IS NULL
UNION ALL SELECT 'address_filled', 'propertyaddress',
    count(propertyaddress) - (SELECT count(propertyaddress) FROM blanked) FROM filled
UNION ALL SELECT 'piece_lost', 'propertyaddress', count(*) FROM filled
    WHERE propertyaddress LIKE '%,%,%'
UNION ALL SELECT 'piece_lost', 'owneraddress', count(*) FROM filled
    WHERE owneraddress LIKE '%,%,%,%'
UNION ALL SELECT 'flag_recoded', 'soldasvacant', count(*) FROM filled
    WHERE {fold("soldasvacant")} IN ('y', 'n')
UNION ALL SELECT 'duplicate_removed', 'uniqueid', count(*) FROM numbered WHERE row_num > 1
UNION ALL {_BLANKED_COUNTS}"""

PROPERTY_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, coalesce(sum(n) FILTER (missing), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (blank), 0)::BIGINT AS blank_count,
       count(*) FILTER (NOT missing AND NOT blank) AS distinct_count,
       coalesce(max(n) FILTER (NOT missing AND NOT blank), 0) AS top_count,
       {"NULL" if name in _NUMBER_TYPES else "max(length(v)) FILTER (NOT blank)"}::INTEGER
           AS max_length
FROM (SELECT {name} AS v, count(*) AS n, v = {0 if name in _NUMBER_TYPES else "''"} AS blank,
             v IS NULL {"OR isnan(v)" if name == "acreage" else ""} AS missing
      FROM property_sales GROUP BY v)""" for name in RAW_COLUMNS)

PROPERTY_DELETE_WITHDRAWN = """
SELECT * FROM property_sales
WHERE uniqueid NOT IN (SELECT uniqueid FROM property_changes WHERE withdrawn)"""

PROPERTY_APPEND_NEW = f"""
SELECT * FROM (SELECT *, NULL::BIGINT AS change_id FROM property_sales
               UNION ALL SELECT {COLUMNS}, change_id FROM property_changes WHERE NOT withdrawn)
QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY change_id NULLS FIRST) = 1"""

PROPERTY_APPLY_CHANGES = f"""
SELECT * EXCLUDE (withdrawn)
FROM (SELECT *, NULL::BIGINT AS change_id, false AS withdrawn FROM property_sales
      UNION ALL SELECT {COLUMNS}, change_id, withdrawn FROM property_changes)
QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY change_id DESC NULLS LAST) = 1
    AND NOT withdrawn"""

CHANGED_CLEAN_SALES = (
    f"WITH {build_cleaning_ctes(f'({PROPERTY_APPLY_CHANGES})')} SELECT * FROM clean"
)

PROPERTY_CLEAN_REFRESH = f"""
WITH earlier AS ({PROPERTY_CLEAN}), later AS ({CHANGED_CLEAN_SALES})
SELECT if(uniqueid IN (SELECT uniqueid FROM earlier), 'update', 'insert') AS effect, *
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL SELECT 'delete', * FROM earlier WHERE uniqueid NOT IN (SELECT uniqueid FROM later)"""

NEAR_DUPLICATE_SALES = f"""{CLEANING},
coded AS (
    SELECT uniqueid, {fold("parcelid")} AS parcel, newsaledate AS day, saleprice::BIGINT AS price,
           nullif(upper(regexp_replace(legalreference, '[^A-Za-z0-9]', '', 'g')), '') AS deed
    FROM clean WHERE saleprice > 0
)
SELECT a.uniqueid, min(b.uniqueid) AS match_id, count(*) AS match_count,
       arg_min(abs(a.day - b.day), b.uniqueid)::INTEGER AS days_apart,
       arg_min(abs(a.price - b.price), b.uniqueid) AS price_gap
FROM coded a JOIN coded b USING (parcel, deed)
WHERE b.uniqueid < a.uniqueid AND abs(a.day - b.day) <= 31
  AND 100 * abs(a.price - b.price) <= greatest(a.price, b.price)
GROUP BY a.uniqueid"""

OWNER_NAME_TYPOS = """
WITH names AS (
    SELECT upper(trim(ownername, ' ')) AS name, count(*) AS n FROM property_sales
    WHERE trim(ownername, ' ') <> '' GROUP BY 1
),
shortened AS (
    SELECT name, n, i, name[:i - 1] || name[i + 1:] AS rest
    FROM (SELECT *, unnest(range(1, length(name) + 1)) AS i FROM names)
),
neighbours AS (
    SELECT a.name, a.n, b.name AS other, b.n AS m FROM shortened a JOIN shortened b USING (i, rest)
    UNION SELECT a.name, a.n, b.name, b.n FROM shortened a JOIN names b ON a.rest = b.name
    UNION SELECT b.name, b.n, a.name, a.n FROM shortened a JOIN names b ON a.rest = b.name
)
SELECT name AS owner_name, n AS name_count, first(other ORDER BY m DESC, other) AS suggestion,
       max(m) AS suggestion_count
FROM neighbours WHERE m > n GROUP BY name, n"""


def _connected_components_sql(first: str, second: str) -> str:
    """Build CTEs propagating the minimum uniqueid in ``keyed`` over two keys until convergence."""
    return f"""
spread(step, uniqueid, {first}, {second}, label, changed) AS (
    SELECT 0, uniqueid, {first}, {second}, uniqueid, true FROM keyed
    UNION ALL
    SELECT step + 1, uniqueid, {first}, {second}, lowest, lowest < label
    FROM (SELECT *, bool_or(changed) OVER () AS active,
                 least(min(label) OVER (PARTITION BY {first}),
                       min(label) OVER (PARTITION BY {second})) AS lowest
          FROM spread)
    WHERE active
),
grouped AS (
    SELECT * FROM keyed JOIN (SELECT uniqueid, min(label) AS label FROM spread GROUP BY 1)
    USING (uniqueid)
)"""


PARCEL_DEED_GROUPS = f"""
WITH RECURSIVE keyed AS (
    SELECT uniqueid, parcelid,
           if(parcelid <> '', 'key ' || {fold("parcelid")}, 'row ' || uniqueid) AS parcel,
           if(legalreference <> '', 'key ' || {fold("legalreference")}, 'row ' || uniqueid) AS deed
    FROM property_sales
), {_connected_components_sql("parcel", "deed")}
SELECT uniqueid, label AS group_id, count(*) OVER same AS group_sales,
       count(DISTINCT parcel) FILTER (parcelid <> '') OVER same AS group_parcels
FROM grouped WINDOW same AS (PARTITION BY label)"""

OWNER_NETWORKS = f"""
WITH RECURSIVE keyed AS (
    SELECT uniqueid, saleprice, {fold("trim(ownername, ' ')")} AS name,
           {fold("trim(owneraddress, ' ')")} AS address
    FROM property_sales WHERE name <> '' AND address <> ''
), {_connected_components_sql("name", "address")}
SELECT label AS network_id, count(DISTINCT name) AS name_count,
       count(DISTINCT address) AS address_count, count(*) AS sale_count,
       coalesce(sum(saleprice) FILTER (saleprice > 0), 0)::BIGINT AS total_price
FROM grouped GROUP BY label HAVING name_count > 1"""

PARCEL_SALE_HISTORY = f"""{CLEANING}
SELECT uniqueid, parcelid, ownername, newsaledate, saleprice, row_number() OVER chain AS sale_no,
       lead(newsaledate) OVER chain AS held_until,
       (newsaledate - lag(newsaledate) OVER chain)::INTEGER AS days_since_previous,
       lag(CASE WHEN saleprice > 0 THEN saleprice END IGNORE NULLS) OVER chain AS previous_price,
       CASE WHEN saleprice > 0 THEN saleprice / previous_price END AS price_ratio
FROM clean WHERE newsaledate IS NOT NULL
WINDOW chain AS (PARTITION BY {fold("parcelid")} ORDER BY newsaledate, uniqueid)"""

CITY_PRICE_SUMMARY = f"""{CLEANING},
located AS (
    SELECT *, min(trim(newpropertycity, ' '))
        OVER (PARTITION BY {fold("trim(newpropertycity, ' ')")}) AS city
    FROM clean WHERE newsaledate IS NOT NULL AND saleprice > 0
        AND trim(newpropertycity, ' ') <> '' AND newpropertycity <> newpropertyaddress
),
years AS (
    SELECT city, year(newsaledate)::INTEGER AS sale_year, count(*) AS sale_count,
           sum(saleprice)::BIGINT AS total_price, median(saleprice::DOUBLE) AS median_price,
           count(*) FILTER ({fold("soldasvacant")} = 'yes') / count(*) AS vacant_share
    FROM located GROUP BY ALL
)
SELECT a.*, a.median_price / b.median_price - 1 AS median_change
FROM years a LEFT JOIN years b ON b.city = a.city AND b.sale_year = a.sale_year - 1"""

MULTI_PARCEL_DEEDS = f"""{CLEANING}
SELECT uniqueid, min(uniqueid) OVER deed AS deed_id,
       count(DISTINCT {fold("parcelid")}) OVER deed AS parcel_count, saleprice AS deed_price,
       saleprice * if(bool_and(coalesce(totalvalue > 0, false)) OVER deed,
                      totalvalue / sum(totalvalue) OVER deed, 1 / count(*) OVER deed)
           AS allocated_price
FROM clean WHERE legalreference IS NOT NULL AND newsaledate IS NOT NULL AND saleprice > 0
WINDOW deed AS (PARTITION BY {fold("legalreference")}, newsaledate, saleprice)
QUALIFY parcel_count > 1"""

ABSENTEE_OWNER_SHARE = f"""{CLEANING},
latest AS (
    SELECT trim(newpropertycity, ' ') AS spelling,
           {fold("nullif(trim(newpropertyaddress, ' '), '')")} AS street,
           {fold("nullif(trim(newpropertycity, ' '), '')")} AS town,
           {fold("nullif(trim(newowneraddress, ' '), '')")} AS mail_street,
           {fold("nullif(trim(newownercity, ' '), '')")} AS mail_town,
           street || mail_street || mail_town IS NOT NULL AS known
    FROM clean WHERE newsaledate IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY {fold("parcelid")} ORDER BY newsaledate DESC, uniqueid DESC) = 1
)
SELECT min(spelling) AS city, count(*) AS parcels, count(*) FILTER (NOT known) AS unknown_owner,
       count(*) FILTER (known AND town <> mail_town) AS other_city,
       count(*) FILTER (known AND town = mail_town AND street <> mail_street) AS same_city,
       count(*) FILTER (known AND town = mail_town AND street = mail_street) AS resident,
       (other_city + same_city) / nullif(parcels - unknown_owner, 0) AS absentee_share
FROM latest WHERE town IS NOT NULL AND town IS DISTINCT FROM street GROUP BY town"""

SALE_PRICE_OUTLIERS = f"""{CLEANING}
SELECT uniqueid, landuse, year(newsaledate)::INTEGER AS sale_year, saleprice,
       quantile_cont(saleprice::DOUBLE, 0.25) OVER peers AS p25,
       quantile_cont(saleprice::DOUBLE, 0.75) OVER peers AS p75,
       CASE WHEN saleprice < p25 / 10 THEN 'low' WHEN saleprice > p75 * 10 THEN 'high' END AS side
FROM clean WHERE newsaledate IS NOT NULL AND saleprice IS NOT NULL
WINDOW peers AS (PARTITION BY year(newsaledate), {fold("landuse")})
QUALIFY count(*) OVER peers >= 20 AND side IS NOT NULL"""

SALE_VERSION_HISTORY = f"""
WITH events AS (
    SELECT {COLUMNS}, NULL::BIGINT AS change_id, false AS withdrawn FROM property_sales
    UNION SELECT {COLUMNS}, change_id, withdrawn FROM property_changes
),
effective AS (
    SELECT * FROM (SELECT *, if(withdrawn, NULL, struct_pack({COLUMNS})) AS state FROM events)
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY uniqueid ORDER BY change_id NULLS FIRST)
)
SELECT {COLUMNS}, count(*) FILTER (NOT withdrawn) OVER sale AS version_no, change_id AS valid_from,
       lead(change_id) OVER sale AS valid_to,
       lead(if(withdrawn, 'withdrawal', 'correction')) OVER sale AS ended_by
FROM effective WINDOW sale AS (PARTITION BY uniqueid ORDER BY change_id NULLS FIRST)
QUALIFY NOT withdrawn"""

BUYER_ORIGINS_SQL = f"""
SELECT min(state) AS owner_state, min(city) AS owner_city, count(*) AS sale_count,
       coalesce(sum(saleprice) FILTER (saleprice > 0), 0)::BIGINT AS total_price
FROM (SELECT nullif(trim(split_part(owneraddress, ',', 3), ' '), '') AS state,
             nullif(trim(split_part(owneraddress, ',', 2), ' '), '') AS city, saleprice
      FROM property_sales)
GROUP BY {fold("state")}, {fold("city")}"""

_KNOWN_VALUES = {
    name: (
        f"nullif({name}, 0)::TEXT"
        if name in _NUMBER_TYPES
        else fold(f"nullif({name}, '')")
    )
    for name in RAW_COLUMNS
}
_CELLS = " UNION ALL ".join(
    f"SELECT uniqueid, '{name}' AS name, {value} AS value FROM property_sales"
    for name, value in _KNOWN_VALUES.items()
)

COLUMN_DEPENDENCIES = f"""
WITH cells AS ({_CELLS}),
counts AS (
    SELECT k.name AS key_column, v.name AS value_column, k.value AS key, v.value, count(*) AS n
    FROM cells k JOIN cells v USING (uniqueid) WHERE k.value IS NOT NULL GROUP BY ALL
),
groups AS (
    SELECT key_column, value_column, sum(n) FILTER (value IS NOT NULL) AS known,
           max(n) FILTER (value IS NOT NULL) AS majority,
           if(count(value) = 1, sum(n) FILTER (value IS NULL), 0) AS fillable
    FROM counts GROUP BY key_column, value_column, key
)
SELECT key_column, value_column, coalesce(sum(known), 0)::BIGINT AS known_rows,
       count(known) AS key_count, coalesce(sum(known - majority), 0)::BIGINT AS violations,
       1 - violations / nullif(known_rows - key_count, 0) AS strength,
       coalesce(sum(fillable), 0)::BIGINT AS fillable_rows
FROM unnest({list(RAW_COLUMNS)}) k(key_column)
     JOIN unnest({list(RAW_COLUMNS)}) v(value_column) ON key_column <> value_column
     LEFT JOIN groups USING (key_column, value_column)
GROUP BY key_column, value_column"""
