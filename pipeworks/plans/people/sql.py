"""DuckDB SQL reference queries for the people jobs."""

from pipeworks.plans.sql_fragments import (
    parse_json,
    parse_integer,
    is_blank,
    json_integer,
    json_text,
)

_PEOPLE = f"""(
    SELECT record_id, file_name, raw_text, doc, {is_blank("raw_text")} AS blank, {json_integer("doc", "id")} AS id,
           {json_text("doc", "name")} AS name, {json_text("doc", "nameextention.middlename")} AS middlename,
           {json_text("doc", "nameextention.suname")} AS surname,
           {json_text("doc", "city")} AS city, {json_text("doc", "country")} AS country
    FROM (SELECT *, {parse_json("raw_text")} AS doc FROM person_records WHERE file_format = 'json')
)"""
_STATUS = "CASE WHEN id IS NULL OR name IS NULL THEN 'bad' ELSE 'good' END AS status"
_CURRENT = """(
    SELECT id, name, city FROM person_dim WHERE is_active = 'Y'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY s_dt DESC) = 1
)"""
_DELTA = """(
    FROM person_changes WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1
)"""


def _build_scd2_merge_sql(delta_sql: str) -> str:
    return f"""
    WITH delta AS {delta_sql}, judged AS (
        SELECT p.*, is_active = 'Y' AND d.id IS NOT NULL
                    AND (p.name IS DISTINCT FROM d.name OR p.city IS DISTINCT FROM d.city) AS closes
        FROM person_dim p LEFT JOIN delta d ON p.id = d.id
    )
    SELECT id, name, city, s_dt, if(closes, DATE '2024-03-02', e_dt) AS e_dt, if(closes, 'N', is_active) AS is_active
    FROM judged
    UNION ALL
    SELECT id, name, city, DATE '2024-03-02', DATE '9999-12-31', 'Y' FROM delta
    WHERE id NOT IN (SELECT id FROM judged WHERE is_active = 'Y' AND NOT closes)
    """


PEOPLE_JSON_QUARANTINE = (
    f"SELECT record_id, raw_text, id, name, city, country, {_STATUS} FROM {_PEOPLE}"
)

PEOPLE_CSV_QUARANTINE = f"""
SELECT record_id, raw_text, {parse_integer("pieces[1]")} AS id, pieces[2] AS name, pieces[3] AS city, pieces[4] AS country,
       {_STATUS}
FROM (SELECT *, string_split(raw_text, ',') AS pieces FROM person_records WHERE file_format = 'csv')
"""

PEOPLE_JSON_STRICT_LOAD = f"""
SELECT file_name, if(failed, 'failed', 'loaded') AS status, if(failed, 0, filled) AS rows_loaded
FROM (
    SELECT file_name, count(*) FILTER (NOT blank) AS filled,
           count(*) FILTER (NOT blank AND (json_type(doc) IS DISTINCT FROM 'OBJECT'
                                           OR id IS NULL AND json_type(doc, '$.id') <> 'NULL')) > 0 AS failed
    FROM {_PEOPLE} GROUP BY file_name
)
"""

PEOPLE_FLATTEN_NAMES = f"SELECT record_id, id, name, middlename, surname, city, country FROM {_PEOPLE} WHERE NOT blank"

PEOPLE_FLATTEN_CARS = f"""
SELECT record_id, CAST(car_no AS INT) AS car_no, id, name, middlename, surname, city, country,
       {json_text("car", "name")} AS carname, {json_integer("car", "model")} AS carmodel
FROM (
    SELECT *, unnest(cars) AS car, generate_subscripts(cars, 1) AS car_no
    FROM (SELECT *, json_extract(doc, '$.cars[*]') AS cars FROM {_PEOPLE})
)
"""

PAY_FILES_MULTILINE_LOAD = f"""
SELECT file_name, {json_text("element", "name")} AS name, {json_text("element", "age")} AS age,
       {json_text("element", "salary")} AS salary, doc IS NULL AS corrupt
FROM (
    SELECT *, unnest(if(json_type(doc) = 'OBJECT', [doc], coalesce(json_extract(doc, '$[*]'), [NULL]))) AS element
    FROM (
        SELECT file_name, {parse_json("raw_text")} AS doc FROM person_records
        WHERE file_format = 'json_array' AND NOT {is_blank("raw_text")}
    )
)
"""

PEOPLE_FILE_STREAM_INGEST = f"""
SELECT id, name, city, coalesce(country, 'Unknown') AS country FROM {_PEOPLE} WHERE NOT blank
"""

PEOPLE_JSON_RELAY = f"""
SELECT record_id, name AS msg_key,
       '{{' || concat_ws(',', '"id":' || id, '"name":' || to_json(name), '"city":' || to_json(city),
                         '"country":' || to_json(country)) || '}}' AS payload
FROM {_PEOPLE}
"""

PEOPLE_CSV_RELAY = rf"""
WITH lines AS (
    SELECT record_id, list_transform(
        regexp_extract_all(',' || raw_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM person_records WHERE file_format = 'csv'
), quoted AS (
    SELECT *, list_transform(
        fields, lambda field: if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field)
    ) AS written
    FROM lines
)
SELECT record_id, fields[2] AS msg_key,
       concat({parse_integer("fields[1]")}, ',', written[2], ',', written[3], ',', written[4]) AS payload
FROM quoted
"""

PEOPLE_STREAM_FAN_OUT = f"""
SELECT unnest(['messages', 'table']) AS sink, record_id, id, name, city, country FROM {_PEOPLE}
"""

PERSON_CHANGE_CLASSIFICATION = f"""
SELECT coalesce(c.id, d.id) AS id,
       CASE WHEN c.id IS NULL THEN 'new'
            WHEN d.id IS NOT NULL AND (c.name IS DISTINCT FROM d.name OR c.city IS DISTINCT FROM d.city) THEN 'changed'
            ELSE 'unchanged' END AS change_type,
       d.id IS NOT NULL AS in_delta, c.name AS old_name, c.city AS old_city, d.name AS new_name, d.city AS new_city
FROM {_CURRENT} c FULL JOIN {_DELTA} d ON c.id = d.id
"""

PERSON_CHANGES_STREAM_UPSERT = f"""
SELECT id, name, city, change_seq AS last_change_seq FROM {_DELTA}
UNION ALL
SELECT id, name, city, NULL FROM {_CURRENT} WHERE id NOT IN (SELECT id FROM {_DELTA})
"""

PERSON_SCD1_MERGE = f"SELECT id, name, city FROM ({PERSON_CHANGES_STREAM_UPSERT})"

PERSON_SCD2_MERGE = _build_scd2_merge_sql(_DELTA)

PEOPLE_DROP_TO_DIMENSION = _build_scd2_merge_sql(f"""(
    FROM {_PEOPLE} WHERE id IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1
    )""")

LOAD_CONSTRAINT_PRECHECK = """
SELECT *, NOT (null_id OR name_too_long OR id_exists OR id_repeated) AS ok
FROM (
    SELECT change_seq, id, name, id IS NULL AS null_id, coalesce(length(name) > 10, false) AS name_too_long,
           coalesce(id IN (SELECT id FROM person_dim), false) AS id_exists,
           id IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY change_seq) > 1 AS id_repeated
    FROM person_changes
)
"""

DATABASE_LOAD_ISOLATING_REJECTS = """
SELECT change_seq, id, name,
       if(change_seq = min(change_seq) FILTER (id IS NOT NULL AND coalesce(length(name), 0) <= 10)
                       OVER (PARTITION BY id),
          'written', 'rejected') AS status
FROM person_changes
"""
