"""DuckDB SQL for manifest planning and log parsing."""


def strip(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def parse_integer_sql(expr: str) -> str:
    is_integer = f"regexp_full_match({strip(expr)}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({strip(expr)} AS BIGINT) END"


WINDOW_ID = """
    CASE WHEN log_date BETWEEN '2017-03-29' AND '2017-04-08' THEN 1
         WHEN log_date BETWEEN '2017-04-09' AND '2017-04-19' THEN 2
         WHEN log_date BETWEEN '2017-04-20' AND '2017-04-30' THEN 3
         WHEN log_date BETWEEN '2017-05-01' AND '2017-05-12' THEN 4 END
"""

MANIFEST_PLAN = f"""
    SELECT line_no, url, contains(url, '_play') AS is_play, contains(url, '_down') AS is_down,
           try_strptime(regexp_extract(url, '(^|/)([0-9]{{8}})[^/]*$', 2), '%Y%m%d')::DATE
               AS log_date,
           {WINDOW_ID} AS window_id,
           window_id IS NOT NULL AND (is_play OR is_down) AS selected
    FROM (SELECT line_no, {strip("url")} AS url FROM log_manifest)
"""

CLASSIFIED_PLAY_LINES = f"""
    SELECT 'play' AS kind, log_date, line, len(f)::INT AS n_fields,
           {parse_integer_sql("f[1]")} AS uid, {strip("f[2]")} AS device,
           {parse_integer_sql("f[3]")} AS song_id, {parse_integer_sql("f[4]")} AS song_type,
           {strip("array_to_string(f[5:-5], ' ')")} AS song_name, {strip("f[-4]")} AS singer,
           {parse_integer_sql("f[-3]")} AS play_time, {parse_integer_sql("f[-2]")} AS song_length,
           {parse_integer_sql("f[-1]")} AS paid_flag,
           CASE WHEN n_fields < 9 THEN 'too_few_fields'
                WHEN list_count([uid, song_id, song_type, play_time, song_length, paid_flag]) < 6
                    THEN 'bad_integer'
                WHEN song_length <= 0 OR play_time < 0 THEN 'out_of_range'
                ELSE 'kept' END AS outcome
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM play_lines)
"""

CLASSIFIED_DOWN_LINES = f"""
    SELECT 'down' AS kind, log_date, line, len(f)::INT AS n_fields,
           {parse_integer_sql("f[1]")} AS uid, {strip("f[2]")} AS device, {parse_integer_sql("f[3]")} AS song_id,
           {strip("array_to_string(f[4:-3], ' ')")} AS song_name, {strip("f[-2]")} AS singer,
           {parse_integer_sql("f[-1]")} AS some_flag,
           CASE WHEN n_fields < 6 THEN 'too_few_fields'
                WHEN list_count([uid, song_id, some_flag]) < 3 THEN 'bad_integer'
                ELSE 'kept' END AS outcome
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM down_lines)
"""

CLASSIFIED_LINES = (
    f"({CLASSIFIED_PLAY_LINES}) UNION ALL BY NAME ({CLASSIFIED_DOWN_LINES})"
)

PARSED_PLAYS = f"""
    SELECT * EXCLUDE (kind, line, n_fields, outcome)
    FROM ({CLASSIFIED_PLAY_LINES}) WHERE outcome = 'kept'
"""

PARSED_DOWNLOADS = f"""
    SELECT * EXCLUDE (kind, line, n_fields, outcome)
    FROM ({CLASSIFIED_DOWN_LINES}) WHERE outcome = 'kept'
"""

MALFORMED_LINES = f"""
    SELECT kind, log_date, line, n_fields, outcome AS reason
    FROM ({CLASSIFIED_LINES}) WHERE outcome IN ('too_few_fields', 'bad_integer')
"""
