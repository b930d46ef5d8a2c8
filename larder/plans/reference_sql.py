"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is a complete query over the stored tables registered as views
under their own names (``inventory_feed``, ``product_seed``,
``product_versions``, ``retail_lines``, ``warehouse_list``).  Times are
returned as plain UTC timestamps, like Spark's.  They restate the rules of the
library in plain SQL, row by row, so that tests can compare the Spark jobs
with an independent formulation.  Processing-time columns are left out.
"""

from __future__ import annotations

# Bronze, flags, quarantine and clean over the raw feed.
FEED_LAYERS = r"""
WITH landed AS (
    SELECT DISTINCT ON (topic, "partition", "offset") *
    FROM inventory_feed
),
envelope AS (
    SELECT decode(value) AS raw_json, timezone('UTC', "timestamp") AS kafka_timestamp, "partition", "offset"
    FROM landed
),
valid_json AS (
    SELECT *, CASE WHEN coalesce(json_valid(raw_json), false) THEN raw_json ELSE 'null' END AS parsed
    FROM envelope
),
objects AS (
    SELECT * EXCLUDE (parsed), json_type(parsed) = 'OBJECT' AS obj,
        CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed ELSE '{}' END AS j
    FROM valid_json
),
bronze AS (
    SELECT
        CASE WHEN obj AND json_type(j, '$.event_id') = 'VARCHAR' THEN json_extract_string(j, '$.event_id') END AS event_id,
        CASE WHEN obj AND json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
        CASE WHEN obj AND json_type(j, '$.product_id') = 'VARCHAR' THEN json_extract_string(j, '$.product_id') END AS product_id,
        CASE WHEN obj AND json_type(j, '$.product_description') = 'VARCHAR' THEN json_extract_string(j, '$.product_description') END AS product_description,
        CASE WHEN obj AND json_type(j, '$.warehouse_id') = 'VARCHAR' THEN json_extract_string(j, '$.warehouse_id') END AS warehouse_id,
        CASE WHEN obj AND json_type(j, '$.warehouse_country') = 'VARCHAR' THEN json_extract_string(j, '$.warehouse_country') END AS warehouse_country,
        CASE WHEN obj AND json_type(j, '$.movement_type') = 'VARCHAR' THEN json_extract_string(j, '$.movement_type') END AS movement_type,
        CASE WHEN obj AND json_type(j, '$.quantity_change') IN ('UBIGINT', 'BIGINT')
                  AND TRY_CAST(json_extract_string(j, '$.quantity_change') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(json_extract_string(j, '$.quantity_change') AS INTEGER) END AS quantity_change,
        CASE WHEN obj AND json_type(j, '$.old_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.old_price') AS DOUBLE) END AS old_price,
        CASE WHEN obj AND json_type(j, '$.new_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.new_price') AS DOUBLE) END AS new_price,
        CASE WHEN obj AND json_type(j, '$.event_timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.event_timestamp') END AS event_timestamp,
        raw_json, kafka_timestamp, "partition", "offset"
    FROM objects
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_timestamp, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(
                 regexp_extract(event_timestamp, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
                 || regexp_extract(event_timestamp, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1)
                 || coalesce(nullif(regexp_extract(event_timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)', 1), ''), ':00')
                 || coalesce(nullif(regexp_extract(event_timestamp, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                 AS TIMESTAMPTZ)
        END AS event_ts_tz
    FROM bronze
),
late AS (
    SELECT * EXCLUDE (event_ts_tz), timezone('UTC', event_ts_tz) AS event_ts,
        (epoch_us(kafka_timestamp) // 1000000) - (epoch_us(timezone('UTC', event_ts_tz)) // 1000000) AS late_s
    FROM timed
),
flagged AS (
    SELECT * EXCLUDE (late_s, tenths),
        tenths / 10.0 AS late_by_minutes,
        tenths > 300 AS is_late,
        reason AS quarantine_reason,
        reason IS NOT NULL AS is_invalid
    FROM (
        SELECT *,
            CAST(sign(late_s) * ((abs(late_s) + 3) // 6) AS BIGINT) AS tenths,
            CASE
                WHEN product_id IS NULL THEN 'missing_product_id'
                WHEN coalesce(movement_type = 'RESTOCK' AND quantity_change < 0, false) THEN 'negative_restock'
                WHEN coalesce(event_type = 'inventory_movement' AND warehouse_id IS NULL, false) THEN 'missing_warehouse'
                WHEN coalesce(event_type = 'price_update' AND (new_price IS NULL OR new_price <= 0), false) THEN 'invalid_price'
                WHEN event_id IS NULL THEN 'other'
            END AS reason
        FROM late
    )
),
quarantine AS (
    SELECT * FROM flagged WHERE is_invalid
),
clean AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp, "partition", "offset") AS rn
        FROM flagged WHERE NOT is_invalid
    ) WHERE rn = 1
),
stock AS (
    SELECT product_id, product_description, warehouse_id, warehouse_country,
        CAST(sum(quantity_change) AS BIGINT) AS quantity_on_hand,
        CAST(count(*) AS BIGINT) AS movement_count,
        max(event_ts) AS last_movement_ts
    FROM clean WHERE event_type = 'inventory_movement'
    GROUP BY ALL
)
"""

BRONZE_PAYLOAD = FEED_LAYERS + """
SELECT event_id, event_type, product_id, product_description, warehouse_id, warehouse_country,
       movement_type, quantity_change, old_price, new_price, event_timestamp, raw_json,
       kafka_timestamp, "partition", "offset"
FROM bronze
"""

EVENT_LATENESS = FEED_LAYERS + """
SELECT "partition", "offset", event_id, event_timestamp, kafka_timestamp, event_ts, late_by_minutes, is_late
FROM flagged
"""

EVENT_VALIDATION_FLAGS = FEED_LAYERS + """
SELECT "partition", "offset", event_id, is_invalid, quarantine_reason FROM flagged
"""

STOCK_LEVELS = FEED_LAYERS + "SELECT * FROM stock"

LOW_STOCK_ALERTS = FEED_LAYERS + """
SELECT product_id, product_description, warehouse_id, quantity_on_hand, last_movement_ts
FROM stock WHERE quantity_on_hand < 10
"""

QUARANTINE_SUMMARY = FEED_LAYERS + """
SELECT quarantine_reason, CAST(count(*) AS BIGINT) AS event_count,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM quarantine GROUP BY quarantine_reason
"""

EVENT_TYPE_COUNTS = FEED_LAYERS + """
SELECT event_type, CAST(count(*) AS BIGINT) AS n FROM bronze GROUP BY event_type
ORDER BY n DESC, event_type ASC NULLS LAST
"""

DUPLICATE_AUDIT = FEED_LAYERS + """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_event_ids,
       CAST(count(*) - count(DISTINCT event_id) AS BIGINT) AS duplicate_count
FROM bronze
"""

QUARANTINE_BREAKDOWN = FEED_LAYERS + """
SELECT quarantine_reason, CAST(count(*) AS BIGINT) AS n FROM quarantine
GROUP BY quarantine_reason ORDER BY n DESC, quarantine_reason
"""

LATE_EVENTS_KEPT = FEED_LAYERS + """
SELECT CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_events_kept FROM clean
"""

LATE_EVENTS_QUARANTINED = FEED_LAYERS + """
SELECT CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_events_quarantined FROM quarantine
"""

LAYER_COUNTS = FEED_LAYERS + """
SELECT 'clean' AS tbl, CAST(count(*) AS BIGINT) AS n FROM clean
UNION ALL
SELECT 'quarantine' AS tbl, CAST(count(*) AS BIGINT) AS n FROM quarantine
"""

RECONCILIATION_GAP = FEED_LAYERS + """
SELECT b.n AS bronze_n, c.n AS clean_n, q.n AS quarantine_n,
       b.n - c.n - q.n AS gap, v.n - c.n AS duplicates_removed,
       (b.n - c.n - q.n) - (v.n - c.n) AS other_losses
FROM (SELECT CAST(count(*) AS BIGINT) n FROM bronze) b,
     (SELECT CAST(count(*) AS BIGINT) n FROM clean) c,
     (SELECT CAST(count(*) AS BIGINT) n FROM quarantine) q,
     (SELECT CAST(count(*) AS BIGINT) n FROM flagged WHERE NOT is_invalid) v
"""

CHECK_RECONCILIATION = FEED_LAYERS + """
SELECT * FROM (
    SELECT (SELECT CAST(count(*) AS BIGINT) FROM bronze) AS bronze_n,
           (SELECT CAST(count(*) AS BIGINT) FROM clean) AS clean_n,
           (SELECT CAST(count(*) AS BIGINT) FROM quarantine) AS quarantine_n
) WHERE bronze_n <> clean_n + quarantine_n
"""

CHECK_UNIQUE_EVENT_ID = FEED_LAYERS + """
SELECT event_id, CAST(count(*) AS BIGINT) AS n FROM clean WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_EVENT_TYPES = FEED_LAYERS + """
SELECT event_type, CAST(count(*) AS BIGINT) AS n FROM clean
WHERE event_type IS NOT NULL AND event_type NOT IN ('inventory_movement', 'price_update')
GROUP BY event_type
"""

CHECK_UNKNOWN_MOVEMENT_TYPES = FEED_LAYERS + """
SELECT event_id, movement_type FROM clean
WHERE event_type = 'inventory_movement' AND movement_type IS NOT NULL
  AND movement_type NOT IN ('SALE', 'TRANSFER', 'RESTOCK', 'RETURN', 'ADJUSTMENT')
"""

CHECK_NEGATIVE_RESTOCKS = FEED_LAYERS + """
SELECT event_id FROM clean WHERE movement_type = 'RESTOCK' AND quantity_change < 0
"""

# Price dimension seeded from the catalogue file, then one type-2 step with all updates.
SEED_FROM_CATALOGUE = r"""
    SELECT StockCode AS product_id, description AS product_description,
        CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
             THEN CAST(trim(unit_price) AS DOUBLE) END AS unit_price,
        TIMESTAMP '2026-01-01 00:00:00' AS effective_start_ts,
        TIMESTAMP '9999-12-31 23:59:59' AS effective_end_ts,
        true AS is_current
    FROM product_seed
"""

STORED_VERSIONS = """
    SELECT product_id, product_description, unit_price,
           timezone('UTC', effective_start_ts) AS effective_start_ts,
           timezone('UTC', effective_end_ts) AS effective_end_ts, is_current
    FROM product_versions
"""


def dimension_step(start: str) -> str:
    """The feed layers, then ``seed`` (the starting dimension) and one type-2 step as ``backfill``."""
    return FEED_LAYERS + """,
seed AS (""" + start + """),
updates AS (
    SELECT * FROM clean WHERE event_type = 'price_update' AND new_price IS NOT NULL AND event_ts IS NOT NULL
),
latest AS (
    SELECT product_id, product_description, new_price AS unit_price, event_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id
            ORDER BY event_ts DESC, kafka_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
        FROM updates
    ) WHERE rn = 1
),
marked AS (
    SELECT d.*, u.event_ts AS u_ts,
        coalesce(d.is_current AND u.event_ts IS NOT NULL AND d.effective_start_ts <= u.event_ts
                 AND d.unit_price IS DISTINCT FROM u.unit_price, false) AS closes
    FROM seed d LEFT JOIN latest u USING (product_id)
),
updated AS (
    SELECT product_id, product_description, unit_price, effective_start_ts,
        CASE WHEN closes THEN u_ts ELSE effective_end_ts END AS effective_end_ts,
        is_current AND NOT closes AS is_current, closes
    FROM marked
),
opened AS (
    SELECT product_id, product_description, unit_price, event_ts AS effective_start_ts,
        TIMESTAMP '9999-12-31 23:59:59' AS effective_end_ts, true AS is_current
    FROM latest
    WHERE product_id NOT IN (SELECT product_id FROM updated WHERE is_current AND product_id IS NOT NULL)
),
backfill AS (
    SELECT * EXCLUDE (closes) FROM updated
    UNION ALL
    SELECT * FROM opened
)
"""


DIMENSION_STEP = dimension_step(SEED_FROM_CATALOGUE)
SCD2_APPLY_TO_EXISTING = dimension_step(STORED_VERSIONS) + "SELECT * FROM backfill"

DIM_PRODUCT_SEED = DIMENSION_STEP + "SELECT * FROM seed"
LATEST_PRICE_UPDATE = DIMENSION_STEP + "SELECT * FROM latest"
SCD2_EXPIRED_VERSIONS = DIMENSION_STEP + "SELECT * EXCLUDE (closes) FROM updated WHERE closes"
SCD2_NEW_VERSIONS = DIMENSION_STEP + "SELECT * FROM opened"
DIM_PRODUCT_BACKFILL = DIMENSION_STEP + "SELECT * FROM backfill"
VERSION_STATS = DIMENSION_STEP + """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current_rows
FROM backfill
"""
MULTI_VERSION_PRODUCTS = DIMENSION_STEP + """
SELECT product_id, CAST(count(*) AS BIGINT) AS versions FROM backfill GROUP BY product_id HAVING count(*) > 1
"""
PRODUCTS_WITH_HISTORY = DIMENSION_STEP + """
SELECT * FROM backfill WHERE product_id IN (SELECT product_id FROM backfill GROUP BY product_id HAVING count(*) > 1)
"""
DIM_CURRENT_PRICES = DIMENSION_STEP + """
SELECT product_id, product_description, unit_price, effective_start_ts FROM backfill WHERE is_current
"""
PRICE_AS_OF = DIMENSION_STEP + """
SELECT product_id, product_description, unit_price FROM backfill
WHERE effective_start_ts <= TIMESTAMP '2026-03-20 00:00:00' AND TIMESTAMP '2026-03-20 00:00:00' < effective_end_ts
"""
SEED_STATS = DIMENSION_STEP + """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current_rows FROM seed
"""

# Checks over the stored price history.
CHECK_ONE_CURRENT_PER_PRODUCT = """
SELECT product_id, CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current_count
FROM product_versions GROUP BY product_id HAVING count(*) FILTER (WHERE is_current) <> 1
"""

CHECK_OVERLAPPING_VERSIONS = """
SELECT a.product_id
FROM product_versions a JOIN product_versions b
  ON a.product_id = b.product_id
 AND a.effective_start_ts <> b.effective_start_ts
 AND a.effective_start_ts < b.effective_end_ts
 AND b.effective_start_ts < a.effective_end_ts
"""

CHECK_VERSION_GAPS = """
WITH versions AS (
    SELECT product_id, timezone('UTC', effective_start_ts) AS effective_start_ts,
           timezone('UTC', effective_end_ts) AS effective_end_ts
    FROM product_versions
),
ordered AS (
    SELECT *, lag(effective_end_ts) OVER (PARTITION BY product_id ORDER BY effective_start_ts, effective_end_ts) AS prev_end
    FROM versions
)
SELECT product_id, 'gap' AS issue, prev_end AS at FROM ordered WHERE effective_start_ts > prev_end
UNION ALL
SELECT product_id, 'inverted' AS issue, effective_start_ts AS at FROM versions WHERE effective_start_ts > effective_end_ts
UNION ALL
SELECT product_id, 'equal_start' AS issue, effective_start_ts AS at FROM versions
GROUP BY product_id, effective_start_ts HAVING count(*) >= 2
"""

# Reference data from retail lines.
RETAIL_CLEAN = r"""
SELECT * REPLACE (timezone('UTC', InvoiceDate) AS InvoiceDate) FROM retail_lines
WHERE Description IS NOT NULL AND Price > 0
  AND NOT coalesce(starts_with(Invoice, 'C'), false)
  AND coalesce(regexp_matches(StockCode, '^[0-9]{5}'), false)
"""

CLEANING_STATS = r"""
SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) FILTER (WHERE Description IS NOT NULL AND Price > 0
            AND NOT coalesce(starts_with(Invoice, 'C'), false)
            AND coalesce(regexp_matches(StockCode, '^[0-9]{5}'), false)) AS BIGINT) AS rows_after
FROM retail_lines
"""

PRODUCT_CATALOGUE_ALL_CODES = "WITH clean AS (" + RETAIL_CLEAN + """)
SELECT StockCode, arg_min(Description, row_seq) AS description,
       CAST(quantile_cont(Price, 0.5) AS DOUBLE) AS unit_price, CAST(count(*) AS BIGINT) AS lines
FROM clean GROUP BY StockCode
"""

PRODUCT_CATALOGUE = "WITH codes AS (" + PRODUCT_CATALOGUE_ALL_CODES + """)
SELECT StockCode, description, unit_price FROM codes
ORDER BY NOT regexp_full_match(StockCode, '[0-9]+'),
         CASE WHEN regexp_full_match(StockCode, '[0-9]+') THEN CAST(StockCode AS HUGEINT) END,
         StockCode
LIMIT 300
"""

COUNTRY_FREQUENCY = "WITH clean AS (" + RETAIL_CLEAN + """)
SELECT Country, CAST(count(*) AS BIGINT) AS n FROM clean WHERE Country IS NOT NULL GROUP BY Country
"""

WAREHOUSE_LIST_FROM_LINES = "WITH freq AS (" + COUNTRY_FREQUENCY + """)
SELECT printf('WH-%02d', row_number() OVER (ORDER BY n DESC, Country)) AS warehouse_id, Country AS country
FROM freq ORDER BY n DESC, Country LIMIT 8
"""

# Data-quality reports against the reference tables.
WAREHOUSE_COUNTRY_MISMATCHES = FEED_LAYERS + """,
sent AS (
    SELECT warehouse_id, warehouse_country, CAST(count(*) AS BIGINT) AS movements
    FROM clean WHERE event_type = 'inventory_movement' AND warehouse_id IS NOT NULL
    GROUP BY ALL
)
SELECT s.warehouse_id, w.country AS listed_country, s.warehouse_country AS feed_country, s.movements
FROM sent s LEFT JOIN warehouse_list w USING (warehouse_id)
WHERE s.warehouse_country IS DISTINCT FROM w.country
"""

UNKNOWN_PRODUCTS = FEED_LAYERS + """
SELECT product_id,
       CAST(count(*) FILTER (WHERE event_type = 'inventory_movement') AS BIGINT) AS movements,
       CAST(count(*) FILTER (WHERE event_type = 'price_update') AS BIGINT) AS price_updates,
       CAST(count(*) AS BIGINT) AS events,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM clean
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT StockCode FROM product_seed)
GROUP BY product_id
"""

CATALOGUE_TO_DIM_SEED = "WITH catalogue AS (" + PRODUCT_CATALOGUE + """)
SELECT StockCode AS product_id, description AS product_description, unit_price,
       TIMESTAMP '2026-01-01 00:00:00' AS effective_start_ts,
       TIMESTAMP '9999-12-31 23:59:59' AS effective_end_ts,
       true AS is_current
FROM catalogue
"""

PRICE_HISTORY_FIRST30 = DIMENSION_STEP + """,
history AS (
    SELECT * FROM backfill
    WHERE product_id IN (SELECT product_id FROM backfill GROUP BY product_id HAVING count(*) > 1)
)
SELECT * FROM history
ORDER BY product_id, effective_start_ts, effective_end_ts, unit_price NULLS FIRST,
         product_description NULLS FIRST, is_current
LIMIT 30
"""

STOCK_BY_WAREHOUSE = FEED_LAYERS + """,
merged AS (
    SELECT product_id, product_description, warehouse_id,
           CAST(sum(quantity_on_hand) AS BIGINT) AS quantity_on_hand,
           CAST(sum(movement_count) AS BIGINT) AS movement_count,
           max(last_movement_ts) AS last_movement_ts
    FROM stock GROUP BY product_id, product_description, warehouse_id
)
SELECT m.product_id, m.product_description, m.warehouse_id, w.country,
       m.quantity_on_hand, m.movement_count, m.last_movement_ts
FROM merged m LEFT JOIN warehouse_list w USING (warehouse_id)
"""

STOCK_DAILY_CLOSE = FEED_LAYERS + """,
days AS (
    SELECT product_id, warehouse_id, CAST(event_ts AS DATE) AS stock_day,
           CAST(coalesce(sum(quantity_change) FILTER (WHERE quantity_change > 0), 0) AS BIGINT) AS units_in,
           CAST(coalesce(sum(quantity_change) FILTER (WHERE quantity_change < 0), 0) AS BIGINT) AS units_out,
           count(*) AS movement_count
    FROM clean WHERE event_type = 'inventory_movement' AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, (SELECT CAST(sum(e.units_in + e.units_out) AS BIGINT) FROM days e
             WHERE e.product_id = d.product_id AND e.warehouse_id = d.warehouse_id AND e.stock_day <= d.stock_day) AS closing_quantity
FROM days d
"""

FEED_OFFSET_AUDIT = """
WITH records AS (
    SELECT topic, "partition", "offset", count(*) AS n,
           lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS following
    FROM inventory_feed GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS landed_rows, count(*) AS record_count,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE following > "offset" + 1) AS gap_count,
       min("offset" + 1) FILTER (WHERE following > "offset" + 1) AS first_missing_offset
FROM records GROUP BY topic, "partition"
"""

CONFLICTING_EVENT_IDS = FEED_LAYERS + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) AS newest
    FROM flagged WHERE NOT is_invalid
),
contents AS (
    SELECT event_id, count(*) AS n FROM (
        SELECT DISTINCT event_id, event_type, product_id, product_description, warehouse_id, warehouse_country,
               movement_type, quantity_change, old_price, new_price, event_timestamp
        FROM ranked
    ) GROUP BY event_id HAVING count(*) > 1
),
seen AS (
    SELECT event_id, count(*) AS n, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
    FROM ranked GROUP BY event_id
)
SELECT event_id, s.n AS record_count, c.n AS content_count,
       k.quantity_change AS kept_quantity, r.quantity_change AS last_quantity,
       k.new_price AS kept_price, r.new_price AS last_price, s.first_seen, s.last_seen
FROM contents c JOIN seen s USING (event_id) JOIN clean k USING (event_id) JOIN ranked r USING (event_id)
WHERE r.newest = 1
"""

# Sums of doubles depend on their order, so the value is rounded to cents.
STOCK_VALUE_BY_WAREHOUSE = DIMENSION_STEP + """,
units AS (
    SELECT product_id, warehouse_id, coalesce(sum(quantity_on_hand), 0) AS units FROM stock GROUP BY ALL
),
prices AS (
    SELECT product_id, max(unit_price) AS price FROM backfill WHERE is_current AND NOT isnan(unit_price) GROUP BY product_id
)
SELECT warehouse_id, count(*) AS product_count, CAST(sum(units) AS BIGINT) AS units_on_hand,
       round(coalesce(sum(units * price), 0.0), 2) AS stock_value, count(*) FILTER (WHERE price IS NULL) AS unpriced_products
FROM units LEFT JOIN prices USING (product_id) GROUP BY warehouse_id
"""

# Repaired history: the longest version per start, each ending where the next one starts.
REPAIR_PRICE_HISTORY = """
WITH longest AS (
    SELECT * FROM product_versions
    QUALIFY row_number() OVER (
        PARTITION BY product_id, effective_start_ts
        ORDER BY effective_end_ts DESC, is_current DESC, unit_price DESC NULLS LAST, product_description DESC NULLS LAST
    ) = 1
)
SELECT product_id, product_description, unit_price, timezone('UTC', effective_start_ts) AS effective_start_ts,
    coalesce(timezone('UTC', lead(effective_start_ts) OVER later), TIMESTAMP '9999-12-31 23:59:59') AS effective_end_ts,
    lead(effective_start_ts) OVER later IS NULL AS is_current
FROM longest
WINDOW later AS (PARTITION BY product_id ORDER BY effective_start_ts)
"""

# Fields and JSON types of every payload object.
PAYLOAD_SCHEMA_DRIFT = FEED_LAYERS + """
, sent AS (
    SELECT DISTINCT o."partition", o."offset", o.kafka_timestamp, e.key AS field,
        CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM objects AS o, json_each(o.j) AS e
    WHERE o.obj
)
SELECT field, json_type,
    CASE WHEN field IN ('quantity_change', 'old_price', 'new_price') THEN 'number'
        WHEN field IN ('event_id', 'event_type', 'product_id', 'product_description', 'warehouse_id',
            'warehouse_country', 'movement_type', 'event_timestamp') THEN 'string' END AS declared_type,
    count(*) AS record_count, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM sent GROUP BY field, json_type
"""

# Every retail line, as the extracts hold them.
ALL_RETAIL_LINES = "SELECT * REPLACE (timezone('UTC', InvoiceDate) AS InvoiceDate) FROM retail_lines"

# Clean events without their place on the bus, which a replay may change.
REPLAYED_CLEAN = FEED_LAYERS + """
SELECT event_id, event_type, product_id, product_description, warehouse_id, warehouse_country,
    movement_type, quantity_change, old_price, new_price, event_timestamp, kafka_timestamp, event_ts,
    late_by_minutes, is_late
FROM clean
"""

LOW_STOCK_EPISODES = FEED_LAYERS + """,
changes AS (
    SELECT product_id, warehouse_id, event_ts, sum(coalesce(quantity_change, 0)) AS units, count(*) AS n
    FROM clean WHERE event_type = 'inventory_movement' AND event_ts IS NOT NULL
    GROUP BY ALL
),
levels AS (
    SELECT *, sum(units) OVER place AS stock, sum(units) OVER place < 10 AS low
    FROM changes WINDOW place AS (PARTITION BY product_id, warehouse_id ORDER BY event_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE NOT low) OVER (PARTITION BY product_id, warehouse_id ORDER BY event_ts) AS refills
    FROM levels
),
refilled AS (
    SELECT product_id, warehouse_id, refills - 1 AS refills, event_ts FROM numbered WHERE NOT low
)
SELECT product_id, warehouse_id, min(l.event_ts) AS low_from, any_value(r.event_ts) AS low_until,
       CAST(min(stock) AS BIGINT) AS lowest_quantity, CAST(sum(n) AS BIGINT) AS movement_count
FROM numbered l LEFT JOIN refilled r USING (product_id, warehouse_id, refills)
WHERE low GROUP BY product_id, warehouse_id, refills
"""

REBUILD_PRICE_HISTORY = DIMENSION_STEP + """,
prices AS (
    SELECT product_id, product_description, unit_price, effective_start_ts,
        NULL AS kafka_timestamp, NULL AS "partition", NULL AS "offset"
    FROM seed
    UNION ALL
    SELECT product_id, product_description, new_price, event_ts, kafka_timestamp, "partition", "offset" FROM updates
),
one_per_time AS (
    SELECT DISTINCT ON (product_id, effective_start_ts) * FROM prices
    ORDER BY product_id, effective_start_ts, kafka_timestamp DESC NULLS LAST, "partition" DESC, "offset" DESC
),
compared AS (
    SELECT *, lag(unit_price) OVER history AS price_before, row_number() OVER history AS place
    FROM one_per_time WINDOW history AS (PARTITION BY product_id ORDER BY effective_start_ts)
),
changes AS (
    SELECT *, lead(effective_start_ts) OVER (PARTITION BY product_id ORDER BY effective_start_ts) AS next_start
    FROM compared WHERE place = 1 OR unit_price IS DISTINCT FROM price_before
)
SELECT product_id, product_description, unit_price, effective_start_ts,
       coalesce(next_start, TIMESTAMP '9999-12-31 23:59:59') AS effective_end_ts, next_start IS NULL AS is_current
FROM changes
"""

RECOVERED_EVENTS = FEED_LAYERS + """,
named AS (
    SELECT description, min(StockCode) AS found_id FROM product_seed
    WHERE description IS NOT NULL GROUP BY description HAVING count(*) = 1
),
valid AS (
    SELECT q.* REPLACE (found_id AS product_id)
    FROM quarantine q JOIN named ON q.product_description = named.description
    WHERE q.product_id IS NULL AND event_id IS NOT NULL
      AND NOT coalesce(movement_type = 'RESTOCK' AND quantity_change < 0, false)
      AND NOT coalesce(event_type = 'inventory_movement' AND warehouse_id IS NULL, false)
      AND NOT coalesce(event_type = 'price_update' AND (new_price IS NULL OR new_price <= 0), false)
      AND event_id NOT IN (SELECT event_id FROM clean)
)
SELECT DISTINCT ON (event_id) event_id, event_type, product_id, product_description, warehouse_id, warehouse_country,
       movement_type, quantity_change, old_price, new_price, event_timestamp, kafka_timestamp, "partition", "offset",
       event_ts, late_by_minutes, is_late
FROM valid ORDER BY event_id, kafka_timestamp, "partition", "offset"
"""
