"""DuckDB statements that state what the jobs return, written independently of
the Spark plans.  The tests run each statement over the same Parquet tables
(registered as views under their table names) and compare results.

The statements share one prelude of common table expressions that restates the
loading rules: missing tokens, name normalization, number reading, the
dimensions and the fact.  Each constant below is that prelude plus the final
``SELECT`` of one job.
"""

from __future__ import annotations

from strata.functions.numbers import NUMBER_PATTERN
from strata.functions.text import MISSING_TOKENS
from strata.sources.schemas import GDP_YEARS, QUALITY_STEMS, warehouse_stem

_SPACE = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"
_STRIP_RE = f"^{_SPACE}+|{_SPACE}+$"
_NUM_RE = NUMBER_PATTERN.strip("^$")
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '{_STRIP_RE}', '', 'g')"


def _num(x: str) -> str:
    s = _strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '{_NUM_RE}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def _whole(x: str) -> str:
    n = _num(x)
    return f"(CASE WHEN {n} = round({n}) THEN TRY_CAST({n} AS INTEGER) END)"


def _title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(substring(r, 1, 1)) || "
            f"lower(substring(r, 2)) ELSE r END), '')")


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _colon(x: str) -> str:
    s = _strip(x)
    inner = _strip(f"replace({_strip(f'replace({s}, {chr(39)}:{chr(39)}, {chr(39)}{chr(39)})')}, '''', '')")
    cand = f"(CASE WHEN contains({s}, ':') THEN {inner} ELSE {s} END)"
    return f"coalesce({_num(cand)}, 0.0)"


def _comma(x: str) -> str:
    return f"coalesce({_num(f'replace({x}, {chr(39)},{chr(39)}, {chr(39)}{chr(39)})')}, 0.0)"


def _half_up(num: str, den: str) -> str:
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((abs({n}) * 200 + abs({d})) // (2 * abs({d}))) / 100.0 END)")


def _stored(x: str) -> str:
    return f"round(TRY_CAST({x} AS DECIMAL(38,10)), 2)"


_VALUE_COLS = [f"{s}_value" for s in QUALITY_STEMS]
_CATEGORY_COLS = [f"{s}_category" for s in QUALITY_STEMS]
_Q_VALUES = ",\n    ".join(
    f"{_colon(c) if s == 'quality_of_life' else _comma(c)} AS {warehouse_stem(s)}_value"
    for s, c in zip(QUALITY_STEMS, _VALUE_COLS)
)
_Q_LABELS = ",\n    ".join(
    f"coalesce({c}, 'None') AS {warehouse_stem(s)}_category" for s, c in zip(QUALITY_STEMS, _CATEGORY_COLS)
)
_WH_VALUES = [f"{warehouse_stem(s)}_value" for s in QUALITY_STEMS]
_WH_LABELS = [f"{warehouse_stem(s)}_category" for s in QUALITY_STEMS]
_GDP_UNION = "\n  UNION ALL ".join(
    f"SELECT line_id, workbook, sheet_row, country, {y} AS year, y{y} AS value FROM gdp_sheet" for y in GDP_YEARS
)


def _field(name: str) -> str:
    return f"list_filter(field, lambda f: f._name = '{name}')[-1]"


PRELUDE = f"""
WITH
q AS (
  SELECT line_id, {_nulled('country')},
    {', '.join(_nulled(c) for c in _VALUE_COLS + _CATEGORY_COLS)}
  FROM quality_survey
),
qn AS (
  SELECT q.*, coalesce(a.canonical, lower({_strip('q.country')})) AS country_norm
  FROM q LEFT JOIN country_aliases a ON a.alias = lower({_strip('q.country')})
),
g AS (
  {_GDP_UNION}
),
gn AS (
  SELECT g.*, coalesce(a.canonical, lower({_strip('g.country')})) AS country_norm
  FROM g LEFT JOIN country_aliases a ON a.alias = lower({_strip('g.country')})
),
gr AS (
  SELECT s.*, coalesce(a.canonical, lower({_strip('s.country')})) AS country_norm
  FROM gdp_sheet s LEFT JOIN country_aliases a ON a.alias = lower({_strip('s.country')})
),
p0 AS (
  SELECT record_id, source_file, file_time,
    {_field('Country or Area')}._VALUE AS country_or_area,
    {_field('Country or Area')}._key AS country_code,
    {_field('Year')}._VALUE AS year,
    {_field('Value')}._VALUE AS population,
    {_field('Footnote')}._VALUE AS footnote
  FROM population_records
),
pn AS (
  SELECT p0.*, coalesce(a.canonical, lower({_strip('p0.country_or_area')})) AS country_norm
  FROM p0 LEFT JOIN country_aliases a ON a.alias = lower({_strip('p0.country_or_area')})
),
py AS (
  SELECT * FROM (SELECT pn.*, {_whole('pn.year')} AS year_int FROM pn) WHERE year_int IS NOT NULL
),
sk AS (
  SELECT CAST(row_number() OVER (ORDER BY min(line_id)) AS INTEGER) AS country_key,
         country_norm, min(line_id) AS first_line_id
  FROM gn GROUP BY country_norm
),
codes AS (
  SELECT country_norm, country_code, count(*) AS records FROM pn
  WHERE country_norm IS NOT NULL AND country_code IS NOT NULL GROUP BY country_norm, country_code
),
em AS (
  SELECT CAST((SELECT coalesce(max(country_key), 0) FROM sk) + row_number() OVER (ORDER BY r.country_name) AS INTEGER) AS country_key,
         r.country_name AS country_norm, {_title('r.country_name')} AS country_name, r.country_code
  FROM required_members r
  WHERE r.country_name NOT IN (SELECT country_norm FROM sk WHERE country_norm IS NOT NULL)
),
dcn AS (
  SELECT sk.country_key, sk.country_norm, {_title('sk.country_norm')} AS country_name, c.country_code
  FROM sk JOIN codes c ON c.country_norm = sk.country_norm
  UNION ALL
  SELECT country_key, country_norm, country_name, country_code FROM em
),
dim_country AS (SELECT country_key, country_name, country_code FROM dcn),
dim_time AS (
  SELECT y AS time_key, y AS year_value, y < 2025 AS is_historical, 'Annual' AS period_type
  FROM (SELECT year AS y FROM gn UNION SELECT year_int FROM py UNION SELECT 2025) WHERE y IS NOT NULL
),
qv AS (
  SELECT line_id, country_norm,
    {_Q_VALUES},
    {_Q_LABELS}
  FROM qn
),
dim_quality AS (
  SELECT d.country_key, {', '.join('qv.' + c for c in _WH_VALUES + _WH_LABELS)}
  FROM qv JOIN dcn d ON d.country_norm = qv.country_norm
),
align AS (
  SELECT g.line_id, g.year, g.country_norm, g.value AS gdp_value, p.record_id, p.population
  FROM gn g LEFT JOIN py p ON p.country_norm = g.country_norm AND p.year_int = g.year
),
fact AS (
  SELECT d.country_key, a.year AS time_key,
    coalesce({_num('a.gdp_value')}, 0.0) AS gdp_usd,
    CAST(round(coalesce({_num('a.population')}, 0.0)) AS BIGINT) AS population,
    CASE WHEN coalesce({_num('a.population')}, 0.0) > 0
         THEN coalesce({_num('a.gdp_value')}, 0.0) * 1000000 / {_num('a.population')} ELSE 0.0 END AS gdp_per_capita
  FROM align a JOIN dcn d ON d.country_norm = a.country_norm
),
sfact AS (
  SELECT country_key, time_key, {_stored('gdp_usd')} AS gdp_usd, population,
         {_stored('gdp_per_capita')} AS gdp_per_capita
  FROM fact
),
squality AS (
  SELECT country_key, {', '.join(_stored(c) + ' AS ' + c for c in _WH_VALUES)}, {', '.join(_WH_LABELS)}
  FROM dim_quality
),
regions AS (
  SELECT lower(country_name) AS lname, min(region) AS region FROM region_members GROUP BY lower(country_name)
),
country_regions AS (
  SELECT d.country_key, d.country_name, d.country_code, coalesce(r.region, 'Antarctica') AS region
  FROM dim_country d LEFT JOIN regions r ON r.lname = lower(d.country_name)
),
star AS (
  SELECT f.*, c.country_name, t.year_value, q.cost_of_living_value, q.purchasing_power_value, q.climate_value
  FROM sfact f JOIN dim_country c ON c.country_key = f.country_key
  JOIN dim_time t ON t.time_key = f.time_key
  JOIN squality q ON q.country_key = f.country_key
),
r1 AS (
  SELECT c.country_name, f.population, CAST(f.gdp_usd AS DOUBLE) AS gdp_usd, f.time_key
  FROM sfact f JOIN dim_country c ON c.country_key = f.country_key
  WHERE f.time_key = (SELECT max(time_key) FROM sfact WHERE gdp_usd > 0 AND population > 0)
),
r2 AS (
  SELECT year_value, country_name,
    CAST(sum(cost_of_living_value) AS DOUBLE) / count(cost_of_living_value) AS avg_cost_of_living,
    CAST(sum(purchasing_power_value) AS DOUBLE) / count(purchasing_power_value) AS avg_purchasing_power,
    {_half_up('sum(cost_of_living_value) * count(purchasing_power_value)', 'sum(purchasing_power_value) * count(cost_of_living_value)')}
      AS avg_inflation_pressure_ratio
  FROM star GROUP BY ROLLUP (year_value, country_name) HAVING count(*) > 0
),
r3 AS (
  SELECT country_name, year_value,
    CAST(sum(climate_value) AS DOUBLE) / count(climate_value) AS climate_quality_2025,
    CAST(sum(gdp_usd) AS DOUBLE) AS total_gdp_usd,
    {_half_up('sum(gdp_usd) * count(climate_value)', 'sum(climate_value)')}
      AS development_efficiency_ratio
  FROM star WHERE year_value BETWEEN 2020 AND 2025 GROUP BY country_name, year_value
),
r4 AS (
  SELECT q.traffic_commute_category,
    CAST(sum(f.gdp_per_capita) AS DOUBLE) / count(f.gdp_per_capita) AS avg_gdp_per_capita,
    sum(f.population)::BIGINT AS total_population,
    CASE WHEN lower(q.traffic_commute_category) LIKE '%very high%' THEN 1
         WHEN lower(q.traffic_commute_category) LIKE '%high%' THEN 2
         WHEN lower(q.traffic_commute_category) LIKE '%moderate%' THEN 3
         WHEN lower(q.traffic_commute_category) LIKE '%low%' AND lower(q.traffic_commute_category) NOT LIKE '%very%' THEN 4
         WHEN lower(q.traffic_commute_category) LIKE '%very low%' THEN 5
         ELSE 6 END AS sort_order
  FROM sfact f JOIN squality q ON q.country_key = f.country_key
  GROUP BY q.traffic_commute_category
)
"""


def _q(body: str) -> str:
    return PRELUDE + body.strip() + "\n"


QUALITY_CSV_INGEST = _q(f"SELECT line_id, country, country_norm, {', '.join(_VALUE_COLS + _CATEGORY_COLS)} FROM qn")
GDP_WORKBOOK_INGEST = _q("SELECT line_id, workbook, sheet_row, country, country_norm, year, value FROM gn")
POPULATION_XML_INGEST = _q(
    "SELECT record_id, source_file, file_time, country_or_area, country_code, year, population, footnote, country_norm FROM pn"
)
NORMALIZE_NAMES = _q("""
SELECT 'quality_survey' AS table_name, line_id AS row_id, country AS raw_name, country_norm FROM qn
UNION ALL SELECT 'gdp_sheet', line_id, country, country_norm FROM gr
UNION ALL SELECT 'population_records', record_id, country_or_area, country_norm FROM pn
""")
_NAMES = """(SELECT country_norm FROM qn UNION SELECT country_norm FROM gr UNION SELECT country_norm FROM pn)"""
TITLE_CASE_NAMES = _q(f"SELECT country_norm, {_title('country_norm')} AS country_name FROM {_NAMES} WHERE country_norm IS NOT NULL")
CLEAN_COLON_VALUES = _q(
    f"SELECT line_id, quality_of_life_value AS raw_value, {_colon('quality_of_life_value')} AS quality_of_life_value FROM qn"
)
CLEAN_NUMBERS = _q("\nUNION ALL ".join(
    f"SELECT line_id, '{s}_value' AS column_name, {s}_value AS raw_value, {_comma(s + '_value')} AS value FROM qn"
    for s in QUALITY_STEMS if s != "quality_of_life"
))
FILL_CATEGORIES = _q(f"SELECT line_id, {', '.join(_WH_LABELS)} FROM qv")
CATEGORY_RANK = _q("""
SELECT traffic_commute_category,
  CASE WHEN lower(traffic_commute_category) LIKE '%very high%' THEN 1
       WHEN lower(traffic_commute_category) LIKE '%high%' THEN 2
       WHEN lower(traffic_commute_category) LIKE '%moderate%' THEN 3
       WHEN lower(traffic_commute_category) LIKE '%low%' AND lower(traffic_commute_category) NOT LIKE '%very%' THEN 4
       WHEN lower(traffic_commute_category) LIKE '%very low%' THEN 5
       ELSE 6 END AS sort_order,
  count(*) AS lines
FROM qv GROUP BY traffic_commute_category
""")
SURROGATE_KEYS = _q("SELECT country_key, country_norm, first_line_id FROM sk")
ENSURE_MEMBERS = _q("SELECT country_key, country_name, country_code FROM em")
COUNTRY_CODES = _q("SELECT country_norm, country_code, records FROM codes")
DIM_COUNTRY = _q("SELECT * FROM dim_country")
DIM_TIME = _q("SELECT * FROM dim_time")
DIM_QUALITY = _q("SELECT * FROM dim_quality")
ALIGN_SERIES = _q("SELECT * FROM align")
FACT_METRICS = _q("SELECT * FROM fact")
REPORT_LATEST_YEAR = _q("SELECT * FROM r1 ORDER BY country_name NULLS FIRST")
REPORT_COST_ROLLUP = _q("SELECT * FROM r2 ORDER BY year_value NULLS FIRST, country_name NULLS FIRST")
REPORT_CLIMATE_SLICE = _q("SELECT * FROM r3 ORDER BY year_value, country_name")
REPORT_COMMUTE_CATEGORY = _q("SELECT * FROM r4 ORDER BY sort_order, traffic_commute_category")
REPORT_REGION_QUALITY = _q(f"""
SELECT r.region, {_half_up('sum(q.quality_of_life_value)', 'count(q.quality_of_life_value)')} AS avg_quality_of_life_index
FROM squality q JOIN country_regions r ON r.country_key = q.country_key
GROUP BY r.region ORDER BY avg_quality_of_life_index DESC, r.region
""")
COUNTRY_REGIONS = _q("SELECT * FROM country_regions")
YEAR_TOTALS = _q("""
SELECT time_key, count(DISTINCT country_key) AS countries, count(*) AS fact_rows,
  CAST(sum(gdp_usd) AS DOUBLE) AS total_gdp_usd, sum(population)::BIGINT AS total_population
FROM sfact GROUP BY time_key ORDER BY time_key
""")
REGION_YEAR_ROLLUP = _q("""
SELECT r.region, f.time_key AS year_value, CAST(sum(f.gdp_usd) AS DOUBLE) AS total_gdp_usd,
  sum(f.population)::BIGINT AS total_population, count(DISTINCT f.country_key) AS countries
FROM sfact f JOIN country_regions r ON r.country_key = f.country_key
GROUP BY ROLLUP (r.region, f.time_key) HAVING count(*) > 0
ORDER BY r.region NULLS FIRST, year_value NULLS FIRST
""")
COUNTRY_SCORECARD = _q(f"""
, ql AS (SELECT country_key, CAST(sum(quality_of_life_value) AS DOUBLE) / count(quality_of_life_value) AS qv
        FROM squality GROUP BY country_key),
  ly AS (SELECT country_key, max(time_key) AS latest_year FROM sfact WHERE gdp_usd > 0 AND population > 0 GROUP BY country_key),
  lv AS (SELECT f.country_key, ly.latest_year, sum(f.gdp_usd) AS gdp, sum(f.population)::BIGINT AS pop
         FROM sfact f JOIN ly ON ly.country_key = f.country_key AND f.time_key = ly.latest_year GROUP BY ALL)
SELECT c.country_key, c.country_name, c.country_code, c.region, ql.qv AS quality_of_life_value, lv.latest_year,
  CAST(lv.gdp AS DOUBLE) AS gdp_usd, lv.pop AS population,
  CAST(lv.gdp AS DOUBLE) * 1000000 / NULLIF(lv.pop, 0) AS gdp_per_capita
FROM country_regions c LEFT JOIN ql ON ql.country_key = c.country_key LEFT JOIN lv ON lv.country_key = c.country_key
""")

# ------------------------------------------------------------------ audits

SOURCE_PROFILE = _q(f"""
, qs AS (SELECT 'quality_survey' AS table_name, count(*) AS source_rows, count(DISTINCT country_norm) AS countries,
                CAST(NULL AS INTEGER[]) AS years,
                count(*) FILTER (WHERE {_colon('quality_of_life_value')} > 0) AS positive_quality FROM qn),
  gs AS (SELECT 'gdp_sheet', (SELECT count(*) FROM gdp_sheet), count(DISTINCT country_norm),
                CASE WHEN count(*) > 0 THEN list_sort(list_distinct(list(year))) ELSE [] END, CAST(NULL AS BIGINT) FROM gn),
  ps AS (SELECT 'population_records', (SELECT count(*) FROM pn), (SELECT count(DISTINCT country_norm) FROM pn),
                coalesce(list_sort(list_distinct(list(year_int))), []), CAST(NULL AS BIGINT) FROM py),
  u AS (SELECT * FROM qs UNION ALL SELECT * FROM gs UNION ALL SELECT * FROM ps)
SELECT table_name, source_rows, countries, years, list_min(years) AS min_year, list_max(years) AS max_year, positive_quality FROM u
""")
APPROX_SOURCE_PROFILE = None
APPROX_COUNTRY_COUNT_BY_YEAR = None
def _colon_candidate(x: str) -> str:
    s = _strip(x)
    inner = _strip(f"replace({_strip(f'replace({s}, {chr(39)}:{chr(39)}, {chr(39)}{chr(39)})')}, '''', '')")
    return f"(CASE WHEN contains({s}, ':') THEN {inner} ELSE {s} END)"


_UNPARSEABLE_PARTS = [
    f"SELECT 'quality_survey' AS table_name, line_id AS row_id, '{s}_value' AS column_name, {s}_value AS raw_value "
    f"FROM qn WHERE {s}_value IS NOT NULL AND "
    + (f"{_num(_colon_candidate(s + '_value'))} IS NULL" if s == "quality_of_life"
       else f"{_num(f'replace({s}_value, {chr(39)},{chr(39)}, {chr(39)}{chr(39)})')} IS NULL")
    for s in QUALITY_STEMS
] + [
    f"SELECT 'gdp_sheet', line_id, 'y{y}', y{y} FROM gdp_sheet WHERE y{y} IS NOT NULL AND {_num(f'y{y}')} IS NULL"
    for y in GDP_YEARS
] + [
    f"SELECT 'population_records', record_id, 'Value', population FROM pn WHERE population IS NOT NULL AND {_num('population')} IS NULL",
    f"SELECT 'population_records', record_id, 'Year', year FROM pn WHERE year IS NOT NULL AND {_whole('year')} IS NULL",
]
UNPARSEABLE_CELLS = _q("\nUNION ALL ".join(_UNPARSEABLE_PARTS))

_Q_CONTENT = ", ".join(["country"] + _VALUE_COLS + _CATEGORY_COLS)
_G_CONTENT = ", ".join(["country"] + [f"y{y}" for y in GDP_YEARS])
DUPLICATE_SOURCE_ROWS = _q(f"""
SELECT 'quality_survey' AS table_name, min(line_id) AS first_id, count(*) AS copies FROM quality_survey
  GROUP BY {_Q_CONTENT} HAVING count(*) >= 2
UNION ALL SELECT 'gdp_sheet', min(line_id), count(*) FROM gdp_sheet GROUP BY {_G_CONTENT} HAVING count(*) >= 2
UNION ALL SELECT 'population_records', min(record_id), count(*) FROM population_records GROUP BY field HAVING count(*) >= 2
""")
CODE_CONFLICTS = _q("""
SELECT country_norm, list_sort(list(country_code)) AS codes, sum(records)::BIGINT AS records
FROM codes GROUP BY country_norm HAVING count(*) >= 2
""")
ALIAS_COLLISIONS = _q(f"""
, sp AS (
  SELECT 'quality_survey' AS table_name, lower({_strip('country')}) AS spelling, country_norm FROM qn
  UNION ALL SELECT 'gdp_sheet', lower({_strip('country')}), country_norm FROM gr
  UNION ALL SELECT 'population_records', lower({_strip('country_or_area')}), country_norm FROM pn)
SELECT table_name, country_norm, list_sort(list(DISTINCT spelling)) AS spellings, count(*) AS source_rows
FROM sp WHERE country_norm IS NOT NULL GROUP BY table_name, country_norm HAVING count(DISTINCT spelling) >= 2
""")
SOURCE_COVERAGE = _q(f"""
, n AS (SELECT country_norm,
          bool_or(src = 'q') AS in_quality, bool_or(src = 'g') AS in_gdp, bool_or(src = 'p') AS in_population
        FROM (SELECT country_norm, 'q' AS src FROM qn UNION ALL SELECT country_norm, 'g' FROM gr
              UNION ALL SELECT country_norm, 'p' FROM pn) WHERE country_norm IS NOT NULL GROUP BY country_norm)
SELECT n.*, n.country_norm IN (SELECT country_norm FROM codes) AS has_code,
       n.country_norm IN (SELECT country_norm FROM dcn WHERE country_norm IS NOT NULL) AS in_dimension
FROM n
""")
POPULATION_REPEATS = _q("""
SELECT country_norm, year_int AS year, count(*) AS records, count(DISTINCT population) AS distinct_values,
  count(DISTINCT source_file) AS files, max(file_time) AS last_file_time
FROM py WHERE country_norm IS NOT NULL GROUP BY country_norm, year_int HAVING count(*) >= 2
""")
GDP_NAME_REPEATS = _q("""
SELECT country_norm, list_sort(list(line_id)) AS line_ids, list_sort(list(DISTINCT workbook)) AS workbooks
FROM gr WHERE country_norm IS NOT NULL GROUP BY country_norm HAVING count(*) >= 2
""")
UNMATCHED_ROWS = _q("""
SELECT line_id, year, record_id, country_norm,
  CASE WHEN country_norm IS NULL THEN 'null_name' ELSE 'no_code' END AS reason
FROM align WHERE country_norm IS NULL OR country_norm NOT IN (SELECT country_norm FROM dcn WHERE country_norm IS NOT NULL)
""")

# -------------------------------------------------------------- validation

_KEY = "coalesce(CAST({c} AS VARCHAR), 'null')"
_PK_PARTS = [
    ("dim_country", "dim_country", ["country_key"]),
    ("dim_time", "dim_time", ["time_key"]),
    ("dim_quality_of_life", "dim_quality", ["country_key"]),
    ("fact_country_metrics", "fact", ["country_key", "time_key"]),
]
_PK_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, concat_ws('|', {', '.join(_KEY.format(c=c) for c in cols)}) AS key_value, "
    f"count(*) AS row_count FROM {src} GROUP BY {', '.join(cols)} "
    f"HAVING count(*) > 1 OR {' OR '.join(c + ' IS NULL' for c in cols)}"
    for t, src, cols in _PK_PARTS
)
_FK_PARTS = [
    ("dim_quality_of_life", "dim_quality", "country_key", "dim_country", "country_key"),
    ("fact_country_metrics", "fact", "country_key", "dim_country", "country_key"),
    ("fact_country_metrics", "fact", "time_key", "dim_time", "time_key"),
]
_FK_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}.{c}' AS constraint_name, '{t}' AS table_name, {c} AS key_value, count(*) AS row_count FROM {src} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {parent} WHERE {pc} IS NOT NULL) GROUP BY {c}"
    for t, src, c, parent, pc in _FK_PARTS
)


def _over(c: str, p: int, s: int) -> str:
    return f"({c} IS NOT NULL AND abs(round(TRY_CAST({c} AS DECIMAL(38,10)), {s})) >= {10 ** (p - s)})"


def _long(c: str, n: int) -> str:
    return f"({c} IS NOT NULL AND length({c}) > {n})"


_TYPE_CHECKS = [
    ("dim_country", "dim_country", "country_key", "NULL", [("country_name", _long("country_name", 100)),
                                                           ("country_code", _long("country_code", 3))]),
    ("dim_time", "dim_time", "NULL", "time_key", [("period_type", _long("period_type", 20))]),
    ("dim_quality_of_life", "dim_quality", "country_key", "NULL",
     [(c, _over(c, 5, 2)) for c in _WH_VALUES] + [(c, _long(c, 20)) for c in _WH_LABELS]),
    ("fact_country_metrics", "fact", "country_key", "time_key",
     [("gdp_usd", _over("gdp_usd", 15, 2)), ("gdp_per_capita", _over("gdp_per_capita", 10, 2))]),
]
_TYPE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{col}' AS column_name, CAST({ck} AS INTEGER) AS country_key, "
    f"CAST({tk} AS INTEGER) AS time_key, count(*) AS row_count FROM {src} WHERE {cond} GROUP BY ALL"
    for t, src, ck, tk, checks in _TYPE_CHECKS
    for col, cond in checks
)
PRIMARY_KEY_VIOLATIONS = _q(_PK_SQL)
FOREIGN_KEY_VIOLATIONS = _q(_FK_SQL)
TYPE_VIOLATIONS = _q(_TYPE_SQL)
_VALIDATION = f"""
, pkv AS ({_PK_SQL}), fkv AS ({_FK_SQL}), tyv AS ({_TYPE_SQL}),
  val AS (
    SELECT 'primary_key' AS "check", table_name, sum(row_count)::BIGINT AS violations FROM pkv GROUP BY table_name
    UNION ALL SELECT 'foreign_key', table_name, sum(row_count)::BIGINT FROM fkv GROUP BY table_name
    UNION ALL SELECT 'type', table_name, sum(row_count)::BIGINT FROM tyv GROUP BY table_name)
"""
WAREHOUSE_VALIDATION = _q(_VALIDATION + "SELECT * FROM val")
REPORT_CHECKS = _q("""
SELECT 'r1_rows' AS check_name, (SELECT count(*) FROM r1) > 0 AS passed
UNION ALL SELECT 'r2_rows', (SELECT count(*) FROM r2) > 0
UNION ALL SELECT 'r3_rows', (SELECT count(*) FROM r3) > 0
UNION ALL SELECT 'r4_rows', (SELECT count(*) FROM r4) > 0
UNION ALL SELECT 'r1_columns', true
UNION ALL SELECT 'r2_columns', true
UNION ALL SELECT 'r3_columns', true
UNION ALL SELECT 'r4_columns', true
UNION ALL SELECT 'r1_positive', coalesce((SELECT count(*) > 0 AND min(population) > 0 AND min(gdp_usd) > 0 FROM r1), false)
UNION ALL SELECT 'r3_years', coalesce((SELECT count(*) > 0 AND bool_and(coalesce(year_value BETWEEN 2020 AND 2025, false)) FROM r3), false)
""")

# -------------------------------------------------------------- chart data

LOG_SCATTER = _q("""
SELECT country_name, population, gdp_usd,
  CASE WHEN population > 0 THEN log10(population) END AS log_population,
  CASE WHEN gdp_usd > 0 THEN log10(gdp_usd) END AS log_gdp
FROM r1
""")
_COST_ROWS = "(SELECT * FROM r2 WHERE country_name IS NOT NULL AND avg_cost_of_living IS NOT NULL AND avg_purchasing_power IS NOT NULL)"
_HEAT_ROWS = "(SELECT * FROM r3 WHERE country_name IS NOT NULL AND total_gdp_usd IS NOT NULL AND climate_quality_2025 IS NOT NULL)"
METRIC_COMPARISON = _q(f"""
SELECT year_value, country_name, 'avg_cost_of_living' AS metric, avg_cost_of_living AS value FROM {_COST_ROWS}
UNION ALL SELECT year_value, country_name, 'avg_purchasing_power', avg_purchasing_power FROM {_COST_ROWS}
""")
EFFICIENCY_MATRIX = _q(f"""
, kept AS (SELECT * FROM {_HEAT_ROWS} WHERE development_efficiency_ratio IS NOT NULL),
  cells AS (SELECT country_name, year_value, avg(development_efficiency_ratio) AS r FROM kept GROUP BY ALL)
SELECT c.country_name, y.year_value, round_even(coalesce(cells.r, 0.0), 2) AS ratio
FROM (SELECT DISTINCT country_name FROM kept) c CROSS JOIN (SELECT DISTINCT year_value FROM kept) y
LEFT JOIN cells ON cells.country_name = c.country_name AND cells.year_value = y.year_value
""")
CATEGORY_HIERARCHY = _q("""
SELECT 'Traffic Commute Categories' AS node, CAST(NULL AS VARCHAR) AS parent, sum(total_population)::BIGINT AS total_population,
  sum(avg_gdp_per_capita * total_population) / NULLIF(sum(total_population), 0) AS avg_gdp_per_capita, 0 AS sort_order
FROM r4 HAVING count(*) > 0
UNION ALL
SELECT traffic_commute_category, 'Traffic Commute Categories', total_population, avg_gdp_per_capita, sort_order FROM r4
""")
DEFAULT_SELECTIONS = _q(f"""
, lists AS (
  SELECT DISTINCT 'cost_of_living' AS list_name, country_name FROM {_COST_ROWS}
  UNION ALL SELECT DISTINCT 'heatmap', country_name FROM {_HEAT_ROWS}),
  ranked AS (
  SELECT list_name, country_name,
    CAST(row_number() OVER (PARTITION BY list_name ORDER BY country_name COLLATE "C") AS INTEGER) AS position,
    count(*) OVER (PARTITION BY list_name) AS available,
    row_number() OVER (PARTITION BY list_name ORDER BY md5('42:' || country_name), country_name COLLATE "C") AS pick
  FROM lists)
SELECT list_name, country_name, position, available,
  CASE WHEN list_name = 'heatmap' THEN position <= 15 ELSE pick <= 10 END AS is_default
FROM ranked
""")

# ------------------------------------------------------------ writing jobs

STAGE_SOURCES = _q("""
SELECT 'quality_of_life' AS table_name, (SELECT count(*) FROM qn) AS row_count
UNION ALL SELECT 'gdp', (SELECT count(*) FROM gn)
UNION ALL SELECT 'population', (SELECT count(*) FROM pn)
""")
WAREHOUSE_REFRESH = _q(_VALIDATION + """
SELECT 'dim_country' AS table_name, (SELECT count(*) FROM dim_country) AS row_count, (SELECT count(*) FROM val) = 0 AS written
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time), (SELECT count(*) FROM val) = 0
UNION ALL SELECT 'dim_quality_of_life', (SELECT count(*) FROM dim_quality), (SELECT count(*) FROM val) = 0
UNION ALL SELECT 'fact_country_metrics', (SELECT count(*) FROM fact), (SELECT count(*) FROM val) = 0
""")
POPULATION_STREAM_STAGE = POPULATION_XML_INGEST
GDP_STREAM_STAGE = GDP_WORKBOOK_INGEST
POPULATION_HISTORY = _q(f"""
, u AS (
  SELECT country_norm, {_whole('year')} AS year, file_time, record_id, CAST(round({_num('population')}) AS BIGINT) AS population
  FROM pn WHERE country_norm IS NOT NULL AND {_whole('year')} IS NOT NULL AND {_num('population')} IS NOT NULL),
  n AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY country_norm, year, file_time ORDER BY record_id DESC) = 1),
  c AS (SELECT * FROM n QUALIFY population IS DISTINCT FROM lag(population) OVER (PARTITION BY country_norm, year ORDER BY file_time))
SELECT country_norm, year::INTEGER AS year, file_time AS valid_from,
  lead(file_time) OVER (PARTITION BY country_norm, year ORDER BY file_time) AS valid_to, population, record_id
FROM c
""")

# ------------------------------------------------------- published warehouses

STABLE_COUNTRY_KEYS = """
WITH old AS (SELECT * FROM published_country WHERE version = 1), new AS (SELECT * FROM published_country WHERE version = 2),
  kept AS (SELECT country_name, min(country_key) AS k FROM old GROUP BY ALL),
  added AS (SELECT country_name, (SELECT coalesce(max(country_key), 0) FROM old) + row_number() OVER (ORDER BY country_name) AS k
    FROM (SELECT DISTINCT country_name FROM new WHERE country_name NOT IN (SELECT country_name FROM old))),
  keys AS (SELECT * FROM kept UNION ALL SELECT * FROM added),
  by_key AS (SELECT country_key, min(k) AS k FROM new JOIN keys USING (country_name) GROUP BY ALL)
SELECT 'published_country' AS table_name, row_id, k::BIGINT AS country_key FROM new JOIN keys USING (country_name)
UNION ALL SELECT 'published_quality', row_id, k FROM published_quality LEFT JOIN by_key USING (country_key) WHERE version = 2
UNION ALL SELECT 'published_fact', row_id, k FROM published_fact LEFT JOIN by_key USING (country_key) WHERE version = 2
"""
COMPLETED_SERIES = """
WITH f AS (SELECT * FROM published_fact WHERE version = 2), c AS (SELECT * FROM published_country WHERE version = 2),
  y AS (SELECT country_name, time_key, sum(gdp_usd::DECIMAL(30,2))::DOUBLE AS gdp_usd, sum(population)::DOUBLE AS population
    FROM f JOIN c USING (country_key) GROUP BY ALL),
  s AS (SELECT country_name, time_key, 'gdp_usd' AS measure, gdp_usd AS v FROM y
    UNION ALL SELECT country_name, time_key, 'population', population FROM y),
  known AS (SELECT * FROM s WHERE v > 0),
  line AS (SELECT country_name, measure, regr_slope(ln(v), time_key - 2025) AS a, regr_intercept(ln(v), time_key - 2025) AS b
    FROM known WHERE time_key < 2025 GROUP BY ALL HAVING count(*) >= 2),
  grid AS (SELECT * FROM (SELECT DISTINCT country_name, measure FROM s), (SELECT DISTINCT time_key AS t FROM published_time
    WHERE version = 2 AND time_key >= (SELECT min(time_key) FROM f))),
  g AS (SELECT country_name, measure, t, max(v) FILTER (time_key = t) AS here,
      max(time_key) FILTER (time_key < t) AS t0, arg_max(v, time_key) FILTER (time_key < t) AS v0,
      min(time_key) FILTER (time_key > t) AS t1, arg_min(v, time_key) FILTER (time_key > t) AS v1
    FROM grid LEFT JOIN known USING (country_name, measure) GROUP BY ALL)
SELECT country_name, measure, t AS time_key,
  CASE WHEN here IS NOT NULL THEN 'stored' WHEN t0 IS NOT NULL AND t1 IS NOT NULL THEN 'interpolated'
    WHEN t >= 2025 AND a IS NOT NULL THEN 'projected' ELSE 'missing' END AS basis,
  CASE WHEN here IS NOT NULL THEN here WHEN t0 IS NOT NULL AND t1 IS NOT NULL THEN exp(ln(v0) + (ln(v1) - ln(v0)) * (t - t0) / (t1 - t0))
    WHEN t >= 2025 THEN exp(b + a * (t - 2025)) END AS value
FROM g LEFT JOIN line USING (country_name, measure)
"""
INCOME_INEQUALITY = """
WITH r AS (SELECT lower(country_name) AS n, min(region) AS region FROM region_members GROUP BY ALL),
  j AS (SELECT time_key, coalesce(region, 'Antarctica') AS region, gdp_per_capita AS x, population::DOUBLE AS p
    FROM published_fact f JOIN published_country c ON f.country_key = c.country_key AND f.version = 2 AND c.version = 2
    LEFT JOIN r ON n = lower(country_name) WHERE gdp_per_capita > 0 AND population > 0),
  g AS (SELECT * FROM j UNION ALL SELECT time_key, '', x, p FROM j),
  size AS (SELECT time_key, region, count(*) AS observations, sum(p) AS people, sum(p * x) AS earned FROM g GROUP BY ALL),
  pairs AS (SELECT time_key, region, sum(a.p * b.p * abs(a.x - b.x)) AS apart FROM g a JOIN g b USING (time_key, region) GROUP BY ALL)
SELECT time_key, nullif(region, '') AS region, observations, people::BIGINT AS population, apart / (2 * people * earned) AS gini
FROM size JOIN pairs USING (time_key, region)
"""


def by_job() -> dict[str, str]:
    """Job name to statement, for every job whose result is stated exactly."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(value, str)
        and name not in ("PRELUDE", "NUMBER_PATTERN")
    }
