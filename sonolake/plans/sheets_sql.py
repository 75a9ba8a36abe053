"""DuckDB SQL reference implementations of the sheet queries."""

from sonolake.plans.shared_sql import mean_to_tenths

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def _trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _parse_number(text: str) -> str:
    numeric_text = rf"regexp_extract({_trim(text)}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    return f"nullif(nullif(TRY_CAST({numeric_text} AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)"


def _parse_hundredths(cell: str) -> str:
    number = _parse_number(f"replace({cell}, ',', '.')")
    return f"round_even(sign({number}) * least(abs({number}), 1e9) * 100, 0)::BIGINT"


def _first_header_index(*headers: str) -> str:
    return (
        "coalesce("
        + ", ".join(f"min(col_idx) FILTER (cell = '{header}')" for header in headers)
        + ")"
    )


def _sheet_parsing_ctes(
    header_predicate: str,
    date_predicate: str,
    extra_night_headers: tuple[str, ...],
    extra_date_format: tuple[str, str],
) -> str:
    """Build the sheet parsing CTEs. ``extra_date_format`` is the (regex, format) pair of the fourth date format."""
    return rf"""
WITH sheets AS (SELECT path, sheet, count(*) AS n_rows FROM sheet_rows GROUP BY ALL),
cells AS (
    SELECT path, sheet, row_idx, (generate_subscripts(cells, 1) - 1)::INTEGER AS col_idx, unnest(cells) AS cell
    FROM sheet_rows
),
header_rows AS (
    SELECT path, sheet, min(row_idx) AS row_idx FROM cells WHERE {header_predicate} GROUP BY ALL
),
headers AS (SELECT *, {_parse_number("cell")} AS number FROM cells JOIN header_rows USING (path, sheet, row_idx)),
layouts AS (
    SELECT path, sheet, row_idx AS header_idx,
        coalesce(min(col_idx) FILTER ({date_predicate}), 0) AS date_idx,
        {_first_header_index("낮", "day", "Day", "DAY")} AS day_idx,
        {_first_header_index("밤", "night", "Night", "NIGHT", *extra_night_headers)} AS night_idx
    FROM headers GROUP BY path, sheet, row_idx
),
hour_columns AS (
    SELECT path, sheet, col_idx, round_even(number, 0)::INTEGER AS hour_label
    FROM headers JOIN layouts USING (path, sheet) WHERE number > 0.5 AND number <= 24.5 AND col_idx <> date_idx
),
body AS (
    SELECT *, {_trim("replace(sheet, '(시간별)', '')")} AS station_name,
        regexp_extract({_trim("cells[date_idx + 1]")}, '^[^ T]*') AS date_text,
        CASE WHEN regexp_full_match(date_text, '\d{{4}}[-./]\d\d?[-./]\d\d?|{extra_date_format[0]}')
            AND NOT regexp_matches(date_text, '^0000|/0000')
            THEN try_strptime(date_text, ['%Y-%m-%d', '%Y.%m.%d', '%Y/%m/%d', '{extra_date_format[1]}'])::DATE END AS d_kst
    FROM sheet_rows JOIN layouts USING (path, sheet) WHERE row_idx > header_idx
),
hour_cells AS (
    SELECT path, sheet, row_idx, col_idx, station_name, d_kst, hour_label, cells[col_idx + 1] AS cell,
        {_parse_hundredths("cells[col_idx + 1]")} AS level
    FROM body JOIN hour_columns USING (path, sheet) WHERE d_kst IS NOT NULL
),
pairs AS (
    SELECT path, sheet, row_idx, station_name, d_kst,
        {_parse_hundredths("cells[day_idx + 1]")} AS day_level, {_parse_hundredths("cells[night_idx + 1]")} AS night_level
    FROM body WHERE d_kst IS NOT NULL AND day_level IS NOT NULL AND night_level IS NOT NULL
),
hourly AS (
    SELECT * EXCLUDE (cell, level), TRY_CAST(level * 0.01 AS DECIMAL(5,2)) AS db_level
    FROM hour_cells WHERE abs(level) <= 99999
),
daily AS (
    SELECT * EXCLUDE (day_level, night_level), TRY_CAST(day_level * 0.01 AS DECIMAL(6,2)) AS laeq_day,
        TRY_CAST(night_level * 0.01 AS DECIMAL(6,2)) AS laeq_night
    FROM pairs WHERE abs(day_level) <= 999999 AND abs(night_level) <= 999999
),
overflows AS (
    SELECT path FROM hour_cells WHERE abs(level) > 99999
    UNION ALL SELECT path FROM pairs WHERE abs(day_level) > 999999 OR abs(night_level) > 999999
),
stated_keys AS (
    SELECT path, count(*) AS n FROM hourly GROUP BY path, station_name, d_kst, hour_label
    UNION ALL SELECT path, count(*) FROM daily GROUP BY path, station_name, d_kst
),
faults AS (
    SELECT path, path IN (SELECT path FROM stated_keys) AS has_rows,
        (SELECT count(*) FROM overflows WHERE overflows.path = files.path) AS n_overflow,
        (SELECT count(*) FROM stated_keys WHERE stated_keys.path = files.path AND n > 1) AS n_repeated_keys
    FROM (SELECT DISTINCT path FROM sheets) files
),
verdicts AS (
    SELECT path, CASE WHEN n_overflow > 0 THEN 'overflow' WHEN n_repeated_keys > 0 THEN 'repeated_key'
        WHEN NOT has_rows THEN 'empty' ELSE 'ok' END AS status, n_overflow, n_repeated_keys
    FROM faults
),
titles AS (
    SELECT *, regexp_extract(cell, '(\d{{4}}){_WHITESPACE_PATTERN}*년{_WHITESPACE_PATTERN}*(\d\d?){_WHITESPACE_PATTERN}*월', ['y', 'm']) AS found FROM cells
),
periods AS (
    SELECT path, sheet, TRY_CAST(found.y AS INTEGER) AS period_year, TRY_CAST(found.m AS INTEGER) AS period_month
    FROM titles WHERE period_month BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY path, sheet ORDER BY col_idx, row_idx) = 1
)"""


PARSED_SHEETS = _sheet_parsing_ctes(
    "row_idx < 30 AND cell LIKE '%측정일%'",
    "cell LIKE '%측정%' OR cell LIKE '%시간%'",
    (),
    (r"\d{8}", "%Y%m%d"),
)
_TRIAL_PARSED_SHEETS = _sheet_parsing_ctes(
    "row_idx < 40 AND regexp_matches(cell, '낮|day|Day')",
    "cell LIKE '%측정일%'",
    ("심야",),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
)

PROFILE_GAINS_AND_LOSSES = f"""
WITH trial AS ({_TRIAL_PARSED_SHEETS} FROM hourly UNION ALL BY NAME FROM daily),
defaults AS ({PARSED_SHEETS} FROM hourly UNION ALL BY NAME FROM daily),
found AS (
    {_TRIAL_PARSED_SHEETS} SELECT path, sheet, header_idx, date_idx FROM sheets LEFT JOIN layouts USING (path, sheet)
),
tagged AS (
    SELECT *, 'trial' AS tag FROM trial
    UNION ALL SELECT *, 'gained' FROM (FROM trial EXCEPT ALL FROM defaults)
    UNION ALL SELECT *, 'lost' FROM (FROM defaults EXCEPT ALL FROM trial)
)
SELECT found.*, count(db_level) FILTER (tag = 'trial') AS n_hourly, count(laeq_day) FILTER (tag = 'trial') AS n_daily,
    coalesce(sum(db_level) FILTER (tag = 'trial'), 0)::DECIMAL(20,2) AS sum_db_level,
    count(*) FILTER (tag = 'gained') AS n_gained, count(*) FILTER (tag = 'lost') AS n_lost
FROM found LEFT JOIN tagged USING (path, sheet) GROUP BY ALL
"""

SHEET_LAYOUTS = f"""{PARSED_SHEETS},
labels AS (SELECT path, sheet, list_sort(list(DISTINCT hour_label)) AS labels FROM hour_columns GROUP BY ALL)
SELECT path, sheet, header_idx, date_idx, coalesce(array_to_string(labels, ','), '') AS hours, day_idx, night_idx
FROM sheets LEFT JOIN layouts USING (path, sheet) LEFT JOIN labels USING (path, sheet)
"""

SHEET_PERIODS = f"""{PARSED_SHEETS}
SELECT path, sheet, period_year, period_month FROM sheets LEFT JOIN periods USING (path, sheet)
"""

PARSE_HOURLY_READINGS = f"{PARSED_SHEETS} SELECT * FROM hourly"

PARSE_DAY_NIGHT_LEVELS = f"{PARSED_SHEETS} SELECT * FROM daily"

VALIDATE_FILES = f"{PARSED_SHEETS} SELECT * FROM verdicts"

INGEST_COUNTS = f"""{PARSED_SHEETS},
counts AS (
    SELECT *,
        (SELECT count(*) FROM hourly WHERE hourly.path = sheets.path AND hourly.sheet = sheets.sheet) AS n_hourly,
        (SELECT count(*) FROM daily WHERE daily.path = sheets.path AND daily.sheet = sheets.sheet) AS n_daily
    FROM sheets
)
SELECT *, (sum(n_hourly) OVER file)::BIGINT AS file_hourly, (sum(n_daily) OVER file)::BIGINT AS file_daily,
    file_hourly = 0 AND file_daily = 0 AS file_skipped
FROM counts WINDOW file AS (PARTITION BY path)
"""

REJECTED_CELLS = f"""{PARSED_SHEETS},
rejected AS (
    SELECT path, sheet, row_idx, date_idx AS col_idx, cells[date_idx + 1] AS cell, 'bad_date' AS reason
    FROM body SEMI JOIN hour_columns USING (path, sheet) WHERE d_kst IS NULL
    UNION ALL
    SELECT path, sheet, row_idx, col_idx, cell, if(level IS NULL, 'not_a_number', 'overflow')
    FROM hour_cells WHERE level IS NULL OR abs(level) > 99999
)
SELECT * FROM rejected WHERE {_trim("cell")} <> ''
"""

MISFILED_DATES = f"""{PARSED_SHEETS}
SELECT path, sheet, row_idx, d_kst, period_year, period_month FROM body JOIN periods USING (path, sheet)
WHERE year(d_kst) <> period_year OR month(d_kst) <> period_month
"""

SHEETS_TO_STATION_SUMMARY = f"""{PARSED_SHEETS},
versions AS (
    SELECT station_name, d_kst, laeq_day, laeq_night, path FROM daily JOIN verdicts USING (path) WHERE status = 'ok'
    UNION ALL SELECT name, d_kst, laeq_day, laeq_night, NULL FROM stations LEFT JOIN noise_level_d USING (station_id)
),
merged AS (
    FROM versions QUALIFY row_number() OVER (PARTITION BY station_name, d_kst ORDER BY path DESC NULLS LAST) = 1
)
SELECT station_name, count(d_kst) AS n_days, count(path) AS n_loaded,
    {mean_to_tenths("laeq_day")} AS laeq_day, {mean_to_tenths("laeq_night")} AS laeq_night
FROM merged GROUP BY station_name
"""
