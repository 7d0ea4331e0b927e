"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

The SQL reads the raw tables as views named after them and restates each rule
independently of the Spark code, so the two can be compared row by row.  Table
order is ``row_number() OVER ()`` of a plain scan, which follows the stored
row order.  The parsing rules are spelled once as SQL text fragments below and
expanded into every statement that needs them.
"""

from __future__ import annotations

# -------------------------------------------------------------- rule fragments

# Python's white space: separators plus the control characters it strips.
_WS = r"[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MISSING = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')"
)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _nm(x: str) -> str:
    return f"(CASE WHEN {x} IN {_MISSING} THEN NULL ELSE {x} END)"


def _num(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_matches({s}, '{_NUMBER}') AND NOT isinf(TRY_CAST({s} AS DOUBLE)) "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def _long(x: str) -> str:
    return f"TRY_CAST(TRUNC({_num(x)}) AS BIGINT)"


def _int0(x: str) -> str:
    return f"COALESCE({_long(x)}, 0)"


def _lenient(x: str) -> str:
    s = _strip(f"replace(replace({_strip(x)}, ',', ''), '%', '')")
    return f"(CASE WHEN {s} = '' OR lower({s}) IN ('nan', 'n/a', 'none') THEN NULL ELSE {_num(s)} END)"


def _day(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({s}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN regexp_matches({s}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_matches({s}, '^[0-9]{{8}}$') THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE) END)"
    )


def _utc_day(x: str) -> str:
    s = _strip(x)
    form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2})?)?$"
    full = (
        f"(CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN {s} || ' 00:00:00+00:00' "
        f"WHEN regexp_matches({s}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN {s} ELSE {s} || '+00:00' END)"
    )
    return (
        f"(CASE WHEN regexp_matches({s}, '{form}') "
        f"THEN date_trunc('day', TRY_CAST({full} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"
    )


def _symbol(x: str) -> str:
    return f"NULLIF(upper({_strip(x)}), '')"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '[{_CASED}]+|[^{_CASED}]+'), "
        f"lambda r: CASE WHEN regexp_matches(r, '^[{_CASED}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"
    )


def _sentinel(x: str) -> str:
    return f"(CASE WHEN lower({_strip(x)}) IN ('nan', 'none') THEN NULL ELSE {_strip(x)} END)"


_REVIEW_DELETIONS = [" services", " stores", " solutions", " global", " technologies", ",", ".", " inc", " corp", " co"]


def _review_key(x: str) -> str:
    k = f"replace(replace({x}, ' and ', ''), ' & ', 'and')"
    for part in _REVIEW_DELETIONS:
        k = f"replace({k}, '{part}', '')"
    return f"lower({k})"


def _company_key(x: str) -> str:
    return f"lower(replace(replace({x}, ',', ''), '.', ''))"


def _trend(pct: str) -> str:
    return f"(CASE WHEN {pct} >= 5 THEN 'ALCISTA' WHEN {pct} <= -5 THEN 'BAJISTA' WHEN {pct} IS NOT NULL THEN 'NEUTRA' END)"


# Decision, colour and rule of a symbol by trend, ret and esg.
_RECOMMENDATION = """CASE WHEN (trend IS NULL OR trend = 'NEUTRA') AND ret > 10 AND (esg IS NULL OR esg < 20) THEN 'COMPRA|green|rule1'
         WHEN (trend IS NULL OR trend = 'NEUTRA') AND (ret < 0 OR esg > 35) THEN 'EVITAR|red|rule2'
         WHEN (trend IS NULL OR trend = 'NEUTRA') THEN 'NEUTRA|black|rule3'
         WHEN trend = 'ALCISTA' AND ret > 20 AND (esg IS NULL OR esg < 30) THEN 'COMPRA FUERTE|green|rule4'
         WHEN trend = 'ALCISTA' THEN 'MANTENER|orange|rule5'
         WHEN trend = 'BAJISTA' AND esg > 30 AND (ret IS NULL OR ret < 0) THEN 'VENTA / EVITAR|red|rule6'
         WHEN trend = 'BAJISTA' THEN 'MANTENER|orange|rule7' END"""


# ------------------------------------------------------------- shared relations

PRICE_ROWS_CTE = f"""
stock_src AS (SELECT *, row_number() OVER () - 1 AS _row FROM company_stocks),
price_rows AS (
  SELECT * FROM (
    SELECT {_symbol(_nm('symbol'))} AS symbol, {_day(_nm('date'))} AS date,
           {_num(_nm('adj_close'))} AS adj_close, {_num(_nm('close'))} AS close, {_num(_nm('high'))} AS high,
           {_num(_nm('low'))} AS low, {_num(_nm('open'))} AS open, {_num(_nm('volume'))} AS volume, _row
    FROM stock_src)
  WHERE date IS NOT NULL AND symbol IS NOT NULL AND adj_close IS NOT NULL),
latest AS (
  SELECT symbol, date, open, high, low, close, adj_close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY _row DESC) AS _rn FROM price_rows)
  WHERE _rn = 1),
value_year AS (
  SELECT symbol, CAST(year(date) AS INTEGER) AS year, max(high) AS year_high, min(low) AS year_low,
         (arg_max(adj_close, date) / NULLIF(arg_min(adj_close, date), 0) - 1) * 100 AS annual_return
  FROM latest GROUP BY symbol, year(date))"""

INDEX_ROWS_CTE = f"""
index_src AS (SELECT *, row_number() OVER () - 1 AS _row FROM company_index),
index_rows AS (
  SELECT * FROM (
    SELECT {_day(_nm('date'))} AS date, {_num(_nm('sp500_index'))} AS sp500_index,
           {_num(_nm('dividend'))} AS dividend, {_num(_nm('earnings'))} AS earnings, _row
    FROM index_src)
  WHERE date IS NOT NULL AND sp500_index IS NOT NULL)"""

UNIVERSE_CTE = f"""{PRICE_ROWS_CTE},{INDEX_ROWS_CTE},
members AS (
  SELECT DISTINCT {_symbol('symbol')} AS symbol FROM index_members
  WHERE {_symbol('symbol')} IS NOT NULL AND {_symbol('symbol')} NOT IN ('BRK.B', 'BF.B')),
bench AS (
  SELECT 'S&P 500' AS symbol, date, CAST(NULL AS DOUBLE) AS open, CAST(NULL AS DOUBLE) AS high,
         CAST(NULL AS DOUBLE) AS low, sp500_index AS close FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY _row DESC) AS _rn FROM index_rows
    WHERE date >= DATE '2020-01-01')
  WHERE _rn = 1),
universe AS (
  SELECT symbol, date, open, high, low, close FROM latest
  WHERE date >= DATE '2020-01-01' AND symbol IN (SELECT symbol FROM members)
  UNION ALL SELECT * FROM bench),
priced AS (
  SELECT symbol FROM members
  WHERE symbol IN (SELECT symbol FROM universe WHERE close IS NOT NULL AND symbol <> 'S&P 500')),
ohlc_complete AS (
  SELECT symbol FROM universe GROUP BY symbol
  HAVING count(open) > 0 AND count(high) > 0 AND count(low) > 0 AND count(close) > 0),
trend_rows AS (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS _rn
  FROM universe WHERE close IS NOT NULL),
trend_stats AS (
  SELECT symbol, count(*) AS n, arg_min(close, date) AS first_close, arg_max(close, date) AS last_close
  FROM trend_rows WHERE _rn <= 60 GROUP BY symbol),
trend AS (
  SELECT u.symbol,
         CASE WHEN n >= 2 AND first_close <> 0 THEN (last_close / first_close - 1) * 100 END AS trend_pct
  FROM (SELECT DISTINCT symbol FROM universe) u LEFT JOIN trend_stats USING (symbol))"""

COMPANY_ROWS_CTE = f"""
info_src AS (SELECT *, row_number() OVER () - 1 AS _row FROM company_info),
company_rows AS (
  SELECT CASE WHEN (SELECT count(*) FROM info_src WHERE {_nm('id')} IS NOT NULL) > 0 THEN {_long(_nm('id'))}
              ELSE CAST(_row + 1 AS BIGINT) END AS company_id,
         {_nm('company_ticker')} AS symbol, {_nm('company_name')} AS company_name, {_nm('shortname')} AS shortname,
         {_nm('ceo')} AS ceo, {_int0(_nm('founded'))} AS founded, {_int0(_nm('employees'))} AS employees,
         {_nm('description')} AS description, {_nm('isin')} AS isin, {_num(_nm('marketcap'))} AS marketcap,
         {_title(f"COALESCE(NULLIF({_strip(_nm('sector'))}, ''), 'Unknown')")} AS sector,
         {_title(f"COALESCE(NULLIF({_strip(_nm('industry'))}, ''), 'Unknown')")} AS industry,
         {_title(f"COALESCE(NULLIF({_strip(_nm('location'))}, ''), 'Unknown')")} AS location,
         {_title(f"COALESCE(NULLIF({_strip(_nm('exchange'))}, ''), 'Unknown')")} AS exchange,
         _row
  FROM info_src),
overview AS (
  SELECT symbol, company_name, sector AS sector_name, industry AS industry_name, employees,
         description AS company_description, _row FROM company_rows),
overview_first AS (
  SELECT symbol, company_name, sector_name, industry_name, employees, company_description FROM (
    SELECT {_symbol('symbol')} AS symbol, company_name, sector_name, industry_name, employees, company_description,
           row_number() OVER (PARTITION BY {_symbol('symbol')} ORDER BY _row) AS _rn
    FROM overview WHERE {_symbol('symbol')} IS NOT NULL)
  WHERE _rn = 1)"""

REVIEW_ROWS_CTE = f"""
review_src AS (SELECT *, row_number() OVER () - 1 AS _row FROM company_reviews),
matched AS (
  SELECT r.*, c.company_id, c.symbol AS company_symbol FROM review_src r
  JOIN company_rows c ON {_review_key('r.name')} = {_company_key('COALESCE(c.shortname, c.company_name)')}),
review_kept AS (
  SELECT * FROM (SELECT company_id, {_num(_nm('rating'))} AS rating, _row FROM matched)
  WHERE company_id IS NOT NULL AND rating IS NOT NULL),
review_rating AS (
  SELECT c.company_name, avg(k.rating) AS rating
  FROM review_kept k JOIN company_rows c ON k.company_id = c.company_id
  WHERE c.company_name IS NOT NULL GROUP BY c.company_name)"""

RISK_ROWS_CTE = f"""
risk_src AS (SELECT *, row_number() OVER () - 1 AS _row FROM company_risk_analysis),
risk_rows AS (
  SELECT * FROM (
    SELECT upper({_strip(_nm('symbol'))}) AS symbol, {_num(_nm('total_esg_risk_score'))} AS esg_risk_score,
           {_title(_strip(_nm('sector')))} AS sector, {_title(_strip(_nm('industry')))} AS industry, _row
    FROM risk_src)
  WHERE symbol IS NOT NULL AND symbol <> '' AND esg_risk_score IS NOT NULL
    AND sector IS NOT NULL AND sector <> '' AND industry IS NOT NULL AND industry <> ''),
risk_lookup AS (SELECT symbol, arg_min(esg_risk_score, _row) AS esg_risk_score FROM risk_rows GROUP BY symbol)"""

PROFILE_CTE = f"""{COMPANY_ROWS_CTE},{REVIEW_ROWS_CTE},{RISK_ROWS_CTE},{UNIVERSE_CTE},
latest_value AS (
  SELECT symbol, year, year_high, year_low, annual_return FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY year DESC) AS _rn FROM value_year)
  WHERE _rn = 1),
rating_by_name AS (
  SELECT lower({_strip('company_name')}) AS nk, arg_min(rating, company_name) AS rating
  FROM review_rating GROUP BY lower({_strip('company_name')})),
profile AS (
  SELECT o.symbol, o.company_name, o.sector_name, o.industry_name, o.employees, o.company_description,
         r.esg_risk_score, v.year, v.year_high, v.year_low, v.annual_return, g.rating
  FROM overview_first o
  LEFT JOIN risk_lookup r ON r.symbol = o.symbol
  LEFT JOIN latest_value v ON v.symbol = o.symbol
  LEFT JOIN rating_by_name g ON g.nk = lower({_strip('o.company_name')})),
eligible AS (
  SELECT symbol FROM profile
  WHERE company_name IS NOT NULL AND company_name <> '' AND annual_return IS NOT NULL
    AND esg_risk_score IS NOT NULL AND rating IS NOT NULL
    AND symbol IN (SELECT symbol FROM priced) AND symbol IN (SELECT symbol FROM ohlc_complete)),
decision AS (
  SELECT p.symbol, t.trend_pct, {_trend('t.trend_pct')} AS trend, p.annual_return AS ret, p.esg_risk_score AS esg
  FROM profile p LEFT JOIN trend t USING (symbol)),
recommend AS (
  SELECT symbol, trend_pct, trend,
    {_RECOMMENDATION} AS d
  FROM decision)"""

SENTIMENT_CTE = f"""
headline_once AS (
  SELECT headline_id, any_value({_symbol('symbol')}) AS symbol, any_value(label) AS label
  FROM headlines GROUP BY headline_id),
sentiment AS (
  SELECT symbol, count(*) AS headlines,
         100.0 * count(*) FILTER (WHERE label = 'Positivo') / count(*) AS positive_pct,
         100.0 * count(*) FILTER (WHERE label = 'Negativo') / count(*) AS negative_pct,
         100.0 * count(*) FILTER (WHERE label IS DISTINCT FROM 'Positivo' AND label IS DISTINCT FROM 'Negativo')
               / count(*) AS neutral_pct
  FROM headline_once WHERE symbol IS NOT NULL GROUP BY symbol)"""


def _top5(source: str, label: str) -> str:
    return f"""SELECT year, rank, {label}, annual_return FROM (
  SELECT year, {label}, annual_return,
         CAST(row_number() OVER (PARTITION BY year ORDER BY annual_return DESC, {label}) AS INTEGER) AS rank
  FROM {source} WHERE annual_return IS NOT NULL AND {label} IS NOT NULL)
WHERE rank <= 5"""


def _group_means(column: str, label: str) -> str:
    return f"""(SELECT v.year, o.{column} AS {label}, avg(v.annual_return) AS annual_return
   FROM value_year v JOIN overview_first o ON o.symbol = v.symbol
   GROUP BY v.year, o.{column} HAVING avg(v.annual_return) IS NOT NULL)"""


def _texts(selects: list[str]) -> str:
    return "SELECT DISTINCT text FROM (" + " UNION ALL ".join(selects) + ") WHERE text IS NOT NULL"


_STOCK_COLS = ["adj_close", "close", "high", "low", "open", "volume"]
_SENTINEL_COLS = ["reviews", "ceo_count", "interview_count", "salary", "locations", "roles", "employees",
                  "interview_difficulty", "interview_duration"]

# -------------------------------------------------------------------- queries

TO_NUMBER_SQL = (
    f"SELECT text, {_num('text')} AS value FROM ("
    + _texts([f"SELECT {c} AS text FROM company_stocks" for c in _STOCK_COLS])
    + ")"
)

TO_INT_OR_ZERO_SQL = (
    f"SELECT text, {_int0('text')} AS value FROM ("
    "SELECT DISTINCT text FROM (SELECT employees AS text FROM company_info UNION ALL "
    "SELECT founded FROM company_info UNION ALL SELECT CAST(NULL AS VARCHAR)))"
)

TO_NUMBER_LENIENT_SQL = (
    f"SELECT text, {_lenient('text')} AS value FROM ("
    + _texts([
        "SELECT ceo_approval AS text FROM company_reviews",
        "SELECT rating FROM company_reviews",
        "SELECT esg_risk_percentile FROM company_risk_analysis",
        "SELECT total_esg_risk_score FROM company_risk_analysis",
    ])
    + ")"
)

TO_DAY_SQL = (
    f"SELECT text, {_day('text')} AS value FROM ("
    + _texts(["SELECT date AS text FROM company_stocks", "SELECT date FROM company_index"])
    + ")"
)

SYMBOL_KEY_SQL = (
    f"SELECT text, {_symbol('text')} AS value FROM ("
    + _texts([f"SELECT symbol AS text FROM {t}" for t in
              ["company_stocks", "company_risk_analysis", "index_members", "headlines"]])
    + ")"
)

REVIEW_NULL_SENTINELS_SQL = (
    f"SELECT text, {_sentinel('text')} AS value FROM ("
    + _texts([f"SELECT {c} AS text FROM company_reviews" for c in _SENTINEL_COLS])
    + ")"
)

NAME_MATCH_KEYS_SQL = (
    f"SELECT 'review' AS side, text, {_review_key('text')} AS name_key FROM ("
    + _texts(["SELECT name AS text FROM company_reviews"])
    + f") UNION ALL SELECT 'company' AS side, text, {_company_key('text')} AS name_key FROM ("
    + _texts(["SELECT shortname AS text FROM company_info", "SELECT company_name FROM company_info"])
    + ")"
)

TITLE_CASE_SQL = (
    f"SELECT text, {_title('text')} AS value FROM ("
    + _texts(
        [f"SELECT {_strip(c)} AS text FROM company_info" for c in ["sector", "industry", "location", "exchange"]]
        + [f"SELECT {_strip(c)} AS text FROM company_reviews" for c in ["name", "headquarters"]]
        + [f"SELECT {_strip(c)} AS text FROM company_risk_analysis"
           for c in ["sector", "industry", "esg_risk_level", "controversy_level"]]
    )
    + ")"
)

LATEST_BAR_PER_DAY_SQL = f"WITH {PRICE_ROWS_CTE} SELECT * FROM latest"

COMPANY_VALUE_YEAR_SQL = f"WITH {PRICE_ROWS_CTE} SELECT * FROM value_year"

RETURN_DIRECTION_SQL = (
    f"WITH {PRICE_ROWS_CTE} SELECT symbol, year, CASE WHEN annual_return > 0 THEN 'Crecimiento' "
    "WHEN annual_return < 0 THEN 'Caída' END AS direction FROM value_year"
)

TOP5_SYMBOLS_SQL = f"WITH {PRICE_ROWS_CTE} {_top5('value_year', 'symbol')}"

INDEX_CLEAN_SQL = f"WITH {INDEX_ROWS_CTE} SELECT date, sp500_index, dividend, earnings FROM index_rows"

PRICE_UNIVERSE_SQL = f"WITH {UNIVERSE_CTE} SELECT * FROM universe"

PRICED_SYMBOLS_SQL = f"WITH {UNIVERSE_CTE} SELECT symbol FROM priced"

INDEX_SERIES_SQL = f"WITH {UNIVERSE_CTE} SELECT date, close AS level FROM universe WHERE symbol = 'S&P 500' ORDER BY date"

TRAILING_CLOSES_SQL = f"""WITH {UNIVERSE_CTE}
SELECT symbol, date, close FROM (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS _rn
  FROM universe WHERE close IS NOT NULL) WHERE _rn <= 252"""

RECENT_OHLC_SQL = f"""WITH {UNIVERSE_CTE}
SELECT symbol, date, open, high, low, close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS _rn FROM universe) WHERE _rn <= 30"""

PRICE_TREND_SQL = f"WITH {UNIVERSE_CTE} SELECT symbol, trend_pct, {_trend('trend_pct')} AS trend FROM trend"

OHLC_COMPLETE_SYMBOLS_SQL = f"WITH {UNIVERSE_CTE} SELECT symbol FROM ohlc_complete"

_ALIGNED_CTE = f"""{UNIVERSE_CTE},
aligned_symbols AS (SELECT symbol FROM priced UNION ALL SELECT 'S&P 500'),
aligned AS (
  SELECT date FROM universe WHERE close IS NOT NULL AND symbol IN (SELECT symbol FROM aligned_symbols)
  GROUP BY date HAVING count(DISTINCT symbol) = (SELECT count(*) FROM aligned_symbols))"""

ALIGNED_DATES_SQL = f"WITH {_ALIGNED_CTE} SELECT date FROM aligned"

PRICE_TREND_ALIGNED_SQL = f"""WITH {_ALIGNED_CTE},
aligned_rows AS (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS _rn
  FROM universe WHERE close IS NOT NULL AND date IN (SELECT date FROM aligned)),
aligned_stats AS (
  SELECT symbol, count(*) AS n, arg_min(close, date) AS first_close, arg_max(close, date) AS last_close
  FROM aligned_rows WHERE _rn <= 60 GROUP BY symbol),
aligned_trend AS (
  SELECT s.symbol, CASE WHEN n >= 2 AND first_close <> 0 THEN (last_close / first_close - 1) * 100 END AS trend_pct
  FROM aligned_symbols s LEFT JOIN aligned_stats USING (symbol))
SELECT symbol, trend_pct, {_trend('trend_pct')} AS trend FROM aligned_trend"""

SENTIMENT_MIX_SQL = f"WITH {SENTIMENT_CTE} SELECT * FROM sentiment"

COMPANY_OVERVIEW_SQL = (
    f"WITH {COMPANY_ROWS_CTE} SELECT symbol, company_name, sector_name, industry_name, employees, "
    "company_description FROM overview"
)

SYMBOL_NAME_MAP_SQL = f"""WITH {COMPANY_ROWS_CTE}
SELECT symbol, company_name FROM (
  SELECT {_symbol('symbol')} AS symbol, company_name,
         row_number() OVER (PARTITION BY {_symbol('symbol')} ORDER BY _row DESC) AS _rn
  FROM company_rows WHERE {_symbol('symbol')} IS NOT NULL) WHERE _rn = 1"""

TOP5_INDUSTRIES_SQL = f"WITH {COMPANY_ROWS_CTE},{PRICE_ROWS_CTE} {_top5(_group_means('industry_name', 'industry'), 'industry')}"

TOP5_SECTORS_SQL = f"WITH {COMPANY_ROWS_CTE},{PRICE_ROWS_CTE} {_top5(_group_means('sector_name', 'sector'), 'sector')}"

COMPANY_RISK_LOOKUP_SQL = f"WITH {RISK_ROWS_CTE} SELECT * FROM risk_lookup"

ESG_BAND_SQL = (
    f"WITH {RISK_ROWS_CTE} SELECT symbol, esg_risk_score, CASE WHEN esg_risk_score > 30 THEN 'Riesgo Alto' "
    "WHEN esg_risk_score IS NOT NULL THEN 'Riesgo Moderado' END AS esg_band FROM risk_lookup"
)

COMPANY_REVIEW_RATING_SQL = f"WITH {COMPANY_ROWS_CTE},{REVIEW_ROWS_CTE} SELECT * FROM review_rating"

RATING_BAND_SQL = (
    f"WITH {COMPANY_ROWS_CTE},{REVIEW_ROWS_CTE} SELECT company_name, rating, CASE WHEN rating >= 4.5 "
    "THEN 'Compra Fuerte' WHEN rating >= 3.0 THEN 'Mantener' WHEN rating IS NOT NULL THEN 'Venta' END AS rating_band "
    "FROM review_rating"
)

COMPANY_PROFILE_SQL = f"WITH {PROFILE_CTE} SELECT * FROM profile"

ELIGIBLE_SYMBOLS_SQL = f"WITH {PROFILE_CTE} SELECT symbol FROM eligible ORDER BY symbol"

RECOMMEND_SQL = (
    f"WITH {PROFILE_CTE} SELECT symbol, split_part(d, '|', 1) AS recommendation, split_part(d, '|', 2) AS color, "
    "split_part(d, '|', 3) AS reason FROM recommend"
)

_STOCK_REPORT_CTE = f"""{PROFILE_CTE},
stock_report AS (
  SELECT p.symbol, p.company_name, p.sector_name AS sector, p.industry_name AS industry, p.employees,
         p.company_description AS description, p.rating,
         CASE WHEN p.rating >= 4.5 THEN 'Compra Fuerte' WHEN p.rating >= 3.0 THEN 'Mantener'
              WHEN p.rating IS NOT NULL THEN 'Venta' END AS rating_band,
         p.esg_risk_score,
         CASE WHEN p.esg_risk_score > 30 THEN 'Riesgo Alto' WHEN p.esg_risk_score IS NOT NULL THEN 'Riesgo Moderado' END
           AS esg_band,
         p.year_high, p.year_low, p.annual_return, r.trend_pct, r.trend,
         split_part(r.d, '|', 1) AS recommendation, split_part(r.d, '|', 2) AS color, split_part(r.d, '|', 3) AS reason
  FROM profile p JOIN recommend r USING (symbol) WHERE p.symbol IN (SELECT symbol FROM eligible))"""

STOCK_REPORT_SQL = f"WITH {_STOCK_REPORT_CTE} SELECT * FROM stock_report"

_ADJUSTED_CTE = f"""{_STOCK_REPORT_CTE},{SENTIMENT_CTE},
adjusted AS (
  SELECT s.*, m.positive_pct, m.negative_pct, m.neutral_pct,
    CASE WHEN m.positive_pct >= 75 AND s.recommendation IN ('COMPRA', 'MANTENER') THEN 'COMPRA FUERTE|green|sent1'
         WHEN m.positive_pct >= 75 AND s.recommendation = 'NEUTRA' THEN 'COMPRA|green|sent2'
         WHEN m.positive_pct <= 25 AND s.recommendation IN ('VENTA / EVITAR', 'MANTENER') THEN 'VENTA / EVITAR|red|sent3'
         WHEN m.positive_pct <= 25 AND s.recommendation = 'COMPRA FUERTE' THEN 'MANTENER|orange|sent4'
         WHEN m.positive_pct > 60 AND m.positive_pct < 75 AND s.recommendation = 'MANTENER' THEN 'COMPRA MODERADA|green|sent5'
         WHEN m.positive_pct > 25 AND m.positive_pct < 40 AND s.recommendation = 'COMPRA FUERTE' THEN 'MANTENER|orange|sent6'
         ELSE s.recommendation || '|' || s.color || '|' || s.reason END AS d2
  FROM stock_report s LEFT JOIN sentiment m USING (symbol))"""

RECOMMEND_WITH_SENTIMENT_SQL = (
    f"WITH {_ADJUSTED_CTE} SELECT symbol, split_part(d2, '|', 1) AS recommendation, split_part(d2, '|', 2) AS color, "
    "split_part(d2, '|', 3) AS reason FROM adjusted"
)

SENTIMENT_REPORT_SQL = f"""WITH {_ADJUSTED_CTE}
SELECT symbol, annual_return,
       CASE WHEN annual_return > 0 THEN 'Crecimiento' WHEN annual_return < 0 THEN 'Caída' END AS return_direction,
       esg_risk_score, esg_band, positive_pct, negative_pct, neutral_pct, recommendation AS base_recommendation,
       split_part(d2, '|', 1) AS recommendation, split_part(d2, '|', 2) AS color, split_part(d2, '|', 3) AS reason
FROM adjusted"""

_MARKET_CTE = f"""{COMPANY_ROWS_CTE},{PRICE_ROWS_CTE},
latest_year AS (SELECT max(year) AS year FROM value_year),
market AS (
  SELECT 'symbol' AS level, rank, symbol AS label, annual_return, year FROM ({_top5('value_year', 'symbol')})
  UNION ALL
  SELECT 'industry', rank, industry, annual_return, year FROM ({_top5(_group_means('industry_name', 'industry'), 'industry')})
  UNION ALL
  SELECT 'sector', rank, sector, annual_return, year FROM ({_top5(_group_means('sector_name', 'sector'), 'sector')}))"""

MARKET_REPORT_SQL = (
    f"WITH {_MARKET_CTE} SELECT level, rank, label, annual_return, year FROM market "
    "WHERE year = (SELECT year FROM latest_year)"
)

TOP_SHARE_SQL = f"""WITH {_MARKET_CTE},
top AS (SELECT label AS industry, annual_return FROM market
        WHERE level = 'industry' AND year = (SELECT year FROM latest_year)),
total AS (SELECT sum(CASE WHEN annual_return > 0 THEN annual_return ELSE 0 END) AS w FROM top)
SELECT industry, annual_return,
       CASE WHEN (SELECT w FROM total) <> 0
            THEN 100.0 * (CASE WHEN annual_return > 0 THEN annual_return ELSE 0 END) / (SELECT w FROM total) END AS share_pct
FROM top"""

_DOC_CTE = f"""
doc_src AS (SELECT row_number() OVER () - 1 AS doc_row, data FROM company_historical_stocks),
doc_objects AS (
  SELECT doc_row, CAST(data AS JSON) AS j FROM doc_src
  WHERE data IS NOT NULL AND json_valid(data) AND json_type(CAST(data AS JSON)) = 'OBJECT'),
doc_cells AS (
  SELECT doc_row, j->>'Date' AS date_text, k AS ticker, json_extract_string(j, k) AS cell
  FROM (SELECT doc_row, j, unnest(json_keys(j)) AS k FROM doc_objects) WHERE k <> 'Date'),
valid_cells AS (
  SELECT * FROM doc_cells
  WHERE {_utc_day('date_text')} IS NOT NULL AND length(ticker) >= 2 AND cell IS NOT NULL AND cell <> '0'
    AND len(string_split(cell, '//')) >= 4)"""

UNNEST_PRICE_DOCUMENTS_SQL = f"WITH {_DOC_CTE} SELECT * FROM doc_cells"

VALID_PRICE_CELLS_SQL = f"WITH {_DOC_CTE} SELECT * FROM valid_cells"

SPLIT_PACKED_METRICS_SQL = f"""WITH {_DOC_CTE}
SELECT doc_row, upper({_strip('ticker')}) AS ticker, {_utc_day('date_text')} AS trade_date,
       {_num("string_split(cell, '//')[1]")} AS open, {_num("string_split(cell, '//')[2]")} AS high,
       {_num("string_split(cell, '//')[3]")} AS low, {_num("string_split(cell, '//')[4]")} AS close,
       {_num("string_split(cell, '//')[5]")} AS volume
FROM valid_cells"""

TO_UTC_DAY_SQL = f"""WITH {_DOC_CTE}
SELECT text, {_utc_day('text')} AS value FROM (
  SELECT DISTINCT j->>'Date' AS text FROM doc_objects WHERE j->>'Date' IS NOT NULL)"""

HEADER_NORMALIZATION_SQL = """
SELECT table_name, column_name,
  CASE WHEN table_name = 'company_index' THEN
         replace(replace(replace(replace(lower(CASE WHEN column_name IN ('S&P 500', 'S&P500') THEN 'sp500_index'
                                                  ELSE column_name END), ' ', '_'), '-', '_'), '.', '_'), '&', '')
       WHEN table_name = 'company_info' AND replace(replace(replace(lower(column_name), ' ', '_'), '.', ''), '-', '_') = 'company_ticker' THEN 'symbol'
       WHEN table_name = 'company_info' AND replace(replace(replace(lower(column_name), ' ', '_'), '.', ''), '-', '_') = 'id' THEN 'company_id'
       WHEN table_name = 'company_risk_analysis' THEN
         replace(replace(replace(replace(replace(replace(replace(replace(replace(lower(column_name), ' ', '_'), '.', ''), '-', '_'),
           'total_esg_risk_score', 'esg_risk_score'), 'environment_risk_score', 'env_risk_score'),
           'governance_risk_score', 'gov_risk_score'), 'social_risk_score', 'soc_risk_score'),
           'esg_risk_percentile', 'esg_percentile'), 'esg_risk_level', 'esg_level')
       ELSE replace(replace(replace(lower(column_name), ' ', '_'), '.', ''), '-', '_') END AS silver_name
FROM information_schema.columns
WHERE table_name IN ('company_stocks', 'company_index', 'company_info', 'company_reviews', 'company_risk_analysis')"""

_BENCHMARK_CTE = f"""{INDEX_ROWS_CTE},
index_levels AS (
  SELECT date, sp500_index AS level FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY _row DESC) AS _rn FROM index_rows) WHERE _rn = 1),
benchmark AS (
  SELECT CAST(year(date) AS INTEGER) AS year,
         (arg_max(level, date) / NULLIF(arg_min(level, date), 0) - 1) * 100 AS benchmark_return
  FROM index_levels GROUP BY year(date))"""

BENCHMARK_RETURN_YEAR_SQL = f"WITH {_BENCHMARK_CTE} SELECT * FROM benchmark"

EXCESS_RETURN_YEAR_SQL = f"""WITH {_BENCHMARK_CTE},{PRICE_ROWS_CTE}
SELECT v.symbol, v.year, v.annual_return, b.benchmark_return, v.annual_return - b.benchmark_return AS excess_return
FROM value_year v LEFT JOIN benchmark b USING (year)"""

MATCH_REVIEWS_TO_COMPANIES_SQL = f"""WITH {COMPANY_ROWS_CTE},{REVIEW_ROWS_CTE}
SELECT name, link, description, rating, reviews, ceo_count, interview_count, salary, happiness, ratings, locations,
       roles, interview_experience, interview_difficulty, interview_duration, employees, revenue, website, industry,
       headquarters, ceo_approval, company_id, company_symbol
FROM matched"""

_PRICE_DIMS_CTE = f"""{PRICE_ROWS_CTE},
dim_date AS (SELECT date, row_number() OVER (ORDER BY min(_row)) AS date_id FROM price_rows GROUP BY date),
dim_symbol AS (SELECT symbol, row_number() OVER (ORDER BY min(_row)) AS symbol_id FROM price_rows GROUP BY symbol)"""

BUILD_DATE_DIMENSION_SQL = f"""WITH {_PRICE_DIMS_CTE}
SELECT date_id, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(quarter(date) AS INTEGER) AS quarter, isodow(date) - 1 >= 5 AS is_weekend
FROM dim_date"""

PRICE_STAR_SQL = f"""WITH {_PRICE_DIMS_CTE}
SELECT row_number() OVER (ORDER BY p.symbol, p.date, p._row) AS stock_price_id, d.date_id, s.symbol_id, p.symbol,
       p.date, p.adj_close, p.close, p.high, p.low, p.open, p.volume
FROM price_rows p JOIN dim_date d USING (date) JOIN dim_symbol s USING (symbol)"""

_HISTORY_CTE = f"""{_DOC_CTE},
history_cells AS (
  SELECT * FROM (
    SELECT doc_row, length(ticker) AS key_length, ticker AS key, upper({_strip('ticker')}) AS ticker,
           {_utc_day('date_text')} AS trade_date,
           {_num("string_split(cell, '//')[1]")} AS open, {_num("string_split(cell, '//')[2]")} AS high,
           {_num("string_split(cell, '//')[3]")} AS low, {_num("string_split(cell, '//')[4]")} AS close,
           {_num("string_split(cell, '//')[5]")} AS volume
    FROM valid_cells)
  WHERE close IS NOT NULL),
ordered_cells AS (SELECT *, row_number() OVER (ORDER BY doc_row, key_length, key) AS pos FROM history_cells),
dim_stock_date AS (SELECT trade_date, row_number() OVER (ORDER BY min(pos)) AS date_id FROM ordered_cells GROUP BY trade_date),
dim_stock_ticker AS (SELECT ticker, row_number() OVER (ORDER BY min(pos)) AS ticker_id FROM ordered_cells GROUP BY ticker)"""

BUILD_TRADE_DATE_DIMENSION_SQL = f"""WITH {_HISTORY_CTE}
SELECT date_id, trade_date, CAST(trade_date AS DATE) AS date_only, CAST(year(trade_date) AS INTEGER) AS year,
       CAST(month(trade_date) AS INTEGER) AS month, CAST(day(trade_date) AS INTEGER) AS day
FROM dim_stock_date"""

HISTORY_STAR_SQL = f"""WITH {_HISTORY_CTE}
SELECT row_number() OVER (ORDER BY c.ticker, c.trade_date, c.pos) AS stock_id, d.date_id, t.ticker_id, c.ticker,
       CAST(c.trade_date AS DATE) AS date_only, c.open, c.high, c.low, c.close, c.volume
FROM ordered_cells c JOIN dim_stock_date d USING (trade_date) JOIN dim_stock_ticker t USING (ticker)"""

HISTORY_VS_DAILY_RECONCILE_SQL = f"""WITH {PRICE_ROWS_CTE},{_HISTORY_CTE},
history_day AS (
  SELECT ticker, date_only, close FROM (
    SELECT ticker, CAST(trade_date AS DATE) AS date_only, close,
           row_number() OVER (PARTITION BY ticker, CAST(trade_date AS DATE) ORDER BY pos DESC) AS _rn
    FROM ordered_cells) WHERE _rn = 1)
SELECT l.symbol, l.date, l.close AS daily_close, h.close AS history_close, h.close - l.close AS diff
FROM latest l JOIN history_day h ON h.ticker = l.symbol AND h.date_only = l.date"""


def _first_seen(table: str, value: str, id_col: str) -> str:
    return (f"SELECT {value}, row_number() OVER (ORDER BY min(_row)) AS {id_col} FROM {table} "
            f"WHERE {value} IS NOT NULL GROUP BY {value}")


COMPANY_STAR_SQL = f"""WITH {COMPANY_ROWS_CTE},
dim_sector AS ({_first_seen('company_rows', 'sector', 'sector_id')}),
dim_industry AS ({_first_seen('company_rows', 'industry', 'industry_id')}),
dim_location AS ({_first_seen('company_rows', 'location', 'location_id')}),
dim_exchange AS ({_first_seen('company_rows', 'exchange', 'exchange_id')})
SELECT c.company_id, c.symbol, c.company_name, c.shortname, c.ceo, c.founded, c.employees, c.description, c.isin,
       c.marketcap, s.sector_id, i.industry_id, l.location_id, e.exchange_id
FROM company_rows c JOIN dim_sector s USING (sector) JOIN dim_industry i USING (industry)
JOIN dim_location l USING (location) JOIN dim_exchange e USING (exchange)"""

_RISK_FACT_CTE = f"""
risk_all AS (SELECT *, row_number() OVER () - 1 AS _row FROM company_risk_analysis),
risk_clean AS (
  SELECT * FROM (
    SELECT upper({_strip(_nm('symbol'))}) AS symbol, {_title(_strip(_nm('name')))} AS name,
           {_num(_nm('full_time_employees'))} AS full_time_employees, {_num(_nm('total_esg_risk_score'))} AS esg_risk_score,
           {_num(_nm('environment_risk_score'))} AS env_risk_score, {_num(_nm('governance_risk_score'))} AS gov_risk_score,
           {_num(_nm('social_risk_score'))} AS soc_risk_score, {_num(_nm('controversy_score'))} AS controversy_score,
           {_num(_nm('esg_risk_percentile'))} AS esg_percentile,
           {_title(_strip(_nm('sector')))} AS sector, {_title(_strip(_nm('industry')))} AS industry,
           {_title(_strip(_nm('esg_risk_level')))} AS esg_level, {_title(_strip(_nm('controversy_level')))} AS controversy_level,
           _row
    FROM risk_all)
  WHERE symbol IS NOT NULL AND symbol <> '' AND esg_risk_score IS NOT NULL
    AND sector IS NOT NULL AND sector <> '' AND industry IS NOT NULL AND industry <> ''),
dim_sector_risk AS ({_first_seen('risk_clean', 'sector', 'sector_id')}),
dim_industry_risk AS ({_first_seen('risk_clean', 'industry', 'industry_id')}),
dim_esg_level AS ({_first_seen('risk_clean', 'esg_level', 'esg_level_id')}),
dim_controversy_level AS ({_first_seen('risk_clean', 'controversy_level', 'controversy_level_id')})"""

RISK_STAR_SQL = f"""WITH {_RISK_FACT_CTE}
SELECT row_number() OVER (ORDER BY r.symbol, r._row) AS risk_id, r.symbol, r.name, r.full_time_employees,
       r.esg_risk_score, r.env_risk_score, r.gov_risk_score, r.soc_risk_score, r.controversy_score, r.esg_percentile,
       s.sector_id, i.industry_id, e.esg_level_id, c.controversy_level_id
FROM risk_clean r
LEFT JOIN dim_sector_risk s USING (sector) LEFT JOIN dim_industry_risk i USING (industry)
LEFT JOIN dim_esg_level e USING (esg_level) LEFT JOIN dim_controversy_level c USING (controversy_level)"""

_REVIEW_FIELDS = {
    "name": _title(_strip(_nm('name'))),
    "link": _strip(_nm('link')),
    "description": _strip(_nm('description')),
    "reviews": _sentinel(_nm('reviews')),
    "ceo_count": _sentinel(_nm('ceo_count')),
    "interview_count": _sentinel(_nm('interview_count')),
    "salary": _sentinel(_nm('salary')),
    "happiness": _strip(_nm('happiness')),
    "ratings": _strip(_nm('ratings')),
    "locations": _sentinel(_nm('locations')),
    "roles": _sentinel(_nm('roles')),
    "interview_experience": _strip(_nm('interview_experience')),
    "interview_difficulty": _sentinel(_nm('interview_difficulty')),
    "interview_duration": _sentinel(_nm('interview_duration')),
    "employees": _sentinel(_nm('employees')),
    "revenue": _title(_strip(_nm('revenue'))),
    "website": _strip(_nm('website')),
    "industry": _title(_strip(_nm('industry'))),
    "headquarters": _title(_strip(_nm('headquarters'))),
    "ceo_approval": _title(_strip(_nm('ceo_approval'))),
}

_REVIEW_STAR_CTE = f"""{COMPANY_ROWS_CTE},{REVIEW_ROWS_CTE},
review_clean AS (
  SELECT * FROM (
    SELECT company_id, {_num(_nm('rating'))} AS rating, _row, {', '.join(f'{e} AS {c}' for c, e in _REVIEW_FIELDS.items())}
    FROM matched)
  WHERE company_id IS NOT NULL AND rating IS NOT NULL),
review_ordered AS (SELECT *, row_number() OVER (ORDER BY _row, company_id) AS pos FROM review_clean),
dim_review_industry AS (SELECT industry, row_number() OVER (ORDER BY min(pos)) AS review_industry_id
                        FROM review_ordered WHERE industry IS NOT NULL GROUP BY industry),
dim_headquarters AS (SELECT headquarters, row_number() OVER (ORDER BY min(pos)) AS headquarters_id
                     FROM review_ordered WHERE headquarters IS NOT NULL GROUP BY headquarters),
dim_ceo_approval AS (SELECT ceo_approval, row_number() OVER (ORDER BY min(pos)) AS ceo_approval_id
                     FROM review_ordered WHERE ceo_approval IS NOT NULL GROUP BY ceo_approval)"""

REVIEW_STAR_SQL = f"""WITH {_REVIEW_STAR_CTE}
SELECT row_number() OVER (ORDER BY r.rating DESC, r.pos) AS review_id, r.company_id, r.rating, r.reviews, r.ceo_count,
       r.interview_count, r.salary, r.description, r.happiness, r.ratings, r.locations, r.roles, r.interview_experience,
       r.interview_difficulty, r.interview_duration, r.employees, r.revenue, r.website, i.review_industry_id,
       h.headquarters_id, a.ceo_approval_id
FROM review_ordered r
LEFT JOIN dim_review_industry i USING (industry) LEFT JOIN dim_headquarters h USING (headquarters)
LEFT JOIN dim_ceo_approval a USING (ceo_approval)"""

BUILD_DIMENSIONS_SQL = f"""WITH {COMPANY_ROWS_CTE},{REVIEW_ROWS_CTE},{_RISK_FACT_CTE},{_PRICE_DIMS_CTE},{_HISTORY_CTE},
company_dims AS (
  SELECT 'dim_sector' AS dimension, sector_id AS id, sector AS value FROM ({_first_seen('company_rows', 'sector', 'sector_id')})
  UNION ALL SELECT 'dim_industry', industry_id, industry FROM ({_first_seen('company_rows', 'industry', 'industry_id')})
  UNION ALL SELECT 'dim_location', location_id, location FROM ({_first_seen('company_rows', 'location', 'location_id')})
  UNION ALL SELECT 'dim_exchange', exchange_id, exchange FROM ({_first_seen('company_rows', 'exchange', 'exchange_id')})),
review_clean AS (
  SELECT * FROM (
    SELECT company_id, {_num(_nm('rating'))} AS rating, _row, {', '.join(f'{e} AS {c}' for c, e in _REVIEW_FIELDS.items())}
    FROM matched)
  WHERE company_id IS NOT NULL AND rating IS NOT NULL),
review_ordered AS (SELECT *, row_number() OVER (ORDER BY _row, company_id) AS pos FROM review_clean),
review_dims AS (
  SELECT 'dim_review_industry' AS dimension, row_number() OVER (ORDER BY min(pos)) AS id, industry AS value
  FROM review_ordered WHERE industry IS NOT NULL GROUP BY industry
  UNION ALL SELECT 'dim_headquarters', row_number() OVER (ORDER BY min(pos)), headquarters
  FROM review_ordered WHERE headquarters IS NOT NULL GROUP BY headquarters
  UNION ALL SELECT 'dim_ceo_approval', row_number() OVER (ORDER BY min(pos)), ceo_approval
  FROM review_ordered WHERE ceo_approval IS NOT NULL GROUP BY ceo_approval)
SELECT * FROM company_dims
UNION ALL SELECT * FROM review_dims
UNION ALL SELECT 'dim_sector_risk', sector_id, sector FROM dim_sector_risk
UNION ALL SELECT 'dim_industry_risk', industry_id, industry FROM dim_industry_risk
UNION ALL SELECT 'dim_esg_level', esg_level_id, esg_level FROM dim_esg_level
UNION ALL SELECT 'dim_controversy_level', controversy_level_id, controversy_level FROM dim_controversy_level
UNION ALL SELECT 'dim_symbol', symbol_id, symbol FROM dim_symbol
UNION ALL SELECT 'dim_stock_ticker', ticker_id, ticker FROM dim_stock_ticker"""

HEADLINE_SENTIMENT_STREAM_SQL = SENTIMENT_MIX_SQL

_LEVELS_CTE = f"""{PRICE_ROWS_CTE},{INDEX_ROWS_CTE},
levels AS (
  SELECT symbol, date, adj_close AS level FROM latest WHERE adj_close > 0
  UNION ALL
  SELECT 'S&P 500', date, level FROM (SELECT date, arg_max(sp500_index, _row) AS level FROM index_rows GROUP BY date)
  WHERE level > 0),
returns AS (
  SELECT *, level / lag(level) OVER s - 1 AS change, date - lag(date) OVER s AS gap FROM levels
  WINDOW s AS (PARTITION BY symbol ORDER BY date))"""

YEARLY_VOLATILITY_SQL = f"""WITH {_LEVELS_CTE}
SELECT symbol, CAST(year(date) AS INTEGER) AS year, count(*) AS returns, stddev_samp(change) * sqrt(252) * 100 AS volatility
FROM returns WHERE gap <= 10 GROUP BY ALL"""

RETURN_CORRELATIONS_SQL = f"""WITH {_LEVELS_CTE},{COMPANY_ROWS_CTE},
pairs AS (
  SELECT symbol, 'S&P 500' AS other FROM levels WHERE symbol <> 'S&P 500' GROUP BY symbol
  UNION ALL
  SELECT a.symbol, b.symbol FROM overview_first a JOIN overview_first b USING (industry_name)
  WHERE a.symbol <> b.symbol AND industry_name <> 'Unknown'),
shared AS (
  SELECT p.symbol, p.other, a.date - lag(a.date) OVER s AS gap, a.level / lag(a.level) OVER s - 1 AS x, b.level / lag(b.level) OVER s - 1 AS y
  FROM pairs p JOIN levels a ON a.symbol = p.symbol JOIN levels b ON b.symbol = p.other AND b.date = a.date
  WINDOW s AS (PARTITION BY p.symbol, p.other ORDER BY a.date))
SELECT symbol, other, count(*) AS days,
       CASE WHEN max(abs(x)) > 0 AND max(abs(y)) > 0 THEN corr(x, y) END AS correlation,
       CASE WHEN max(abs(x)) > 0 AND max(abs(y)) > 0 THEN covar_pop(x, y) / var_pop(y) END AS beta
FROM shared WHERE gap <= 10 GROUP BY symbol, other HAVING count(*) >= 60"""

CRISIS_VOLATILITY_SQL = f"""WITH {_LEVELS_CTE},
crises AS (
  SELECT *, first - CAST(last - first + 1 AS INTEGER) AS since FROM (VALUES
    ('pandemic', DATE '2020-02-20', DATE '2020-06-30'), ('war', DATE '2022-02-24', DATE '2022-06-30')) c(crisis, first, last)),
volatility AS (
  SELECT crisis, symbol, any_value(first) AS first, any_value(last) AS last,
         count(*) FILTER (WHERE date < first) AS n_before, count(*) FILTER (WHERE date >= first) AS n_during,
         stddev_samp(change) FILTER (WHERE date < first) * sqrt(252) * 100 AS volatility_before,
         stddev_samp(change) FILTER (WHERE date >= first) * sqrt(252) * 100 AS volatility_during
  FROM returns JOIN crises ON date BETWEEN since AND last WHERE gap <= 10 GROUP BY crisis, symbol),
fall AS (
  SELECT v.*,
         (SELECT arg_max(level, date) FROM levels l WHERE l.symbol = v.symbol AND l.date < v.first) AS base,
         (SELECT min(level) FROM levels l WHERE l.symbol = v.symbol AND l.date BETWEEN v.first AND v.last) AS low
  FROM volatility v WHERE n_before >= 2 AND n_during >= 2),
lowest AS (
  SELECT f.*, (SELECT min(date) FROM levels l WHERE l.symbol = f.symbol AND l.date BETWEEN f.first AND f.last AND l.level = f.low) AS low_date
  FROM fall f)
SELECT crisis, symbol, volatility_before, volatility_during, volatility_during / NULLIF(volatility_before, 0) AS volatility_ratio,
       (low / base - 1) * 100 AS worst_pct, low_date,
       (SELECT min(date) FROM levels l WHERE l.symbol = w.symbol AND l.date > low_date AND l.level >= base AND low < base) AS recovery_date
FROM lowest w"""

GROWTH_REPORT_SQL = f"""WITH {PRICE_ROWS_CTE},
yearly AS (
  SELECT symbol, year(date) AS year, max(date) AS date, arg_max(adj_close, date) AS price FROM latest
  WHERE adj_close > 0 GROUP BY symbol, year(date)),
horizons AS (SELECT unnest([1, 3, 5, 10]) AS years),
pairs AS (
  SELECT years, e.symbol, s.date AS start_date, e.date AS end_date, e.price / s.price AS times, s.year AS first, e.year AS last
  FROM horizons, yearly e JOIN yearly s ON s.symbol = e.symbol AND s.year = e.year - years
  WHERE e.year = (SELECT max(year) FROM yearly))
SELECT CAST(years AS INTEGER) AS years,
       CAST(row_number() OVER (PARTITION BY years ORDER BY (times - 1) * 100 DESC, symbol) AS INTEGER) AS rank,
       symbol, start_date, end_date, (times - 1) * 100 AS growth_pct, (pow(times, 1.0 / years) - 1) * 100 AS annual_growth_pct,
       years = (SELECT count(*) FROM yearly a JOIN yearly b ON b.symbol = a.symbol AND b.year = a.year + 1 AND b.price > a.price
                WHERE a.symbol = p.symbol AND a.year BETWEEN p.first AND p.last - 1) AS sustained
FROM pairs p"""

TREND_BACKTEST_SQL = f"""WITH {UNIVERSE_CTE},
numbered AS (
  SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM universe WHERE close IS NOT NULL),
judged AS (
  SELECT c.symbol, (c.close / f.close - 1) * 100 AS trend_pct, (l.close / c.close - 1) * 100 AS later_pct
  FROM numbered c JOIN numbered f ON f.symbol = c.symbol AND f.n = c.n - 59 JOIN numbered l ON l.symbol = c.symbol AND l.n = c.n + 60
  WHERE f.close <> 0 AND c.close <> 0)
SELECT symbol, {_trend('trend_pct')} AS trend, count(*) AS days, avg(later_pct) AS avg_later_pct,
       100.0 * count(*) FILTER (WHERE later_pct > 0) / count(*) AS rise_pct
FROM judged GROUP BY ALL"""

NEWS_PRICE_IMPACT_SQL = f"""WITH {PRICE_ROWS_CTE},
prices AS (SELECT symbol, date, adj_close FROM latest WHERE adj_close > 0),
news AS (
  SELECT headline_id, any_value({_symbol('symbol')}) AS symbol, any_value(CAST(published_at AS DATE)) AS day,
         any_value(CASE label WHEN 'Positivo' THEN 'positive' WHEN 'Negativo' THEN 'negative' ELSE 'neutral' END) AS sentiment
  FROM headlines GROUP BY headline_id),
days AS (SELECT symbol, day, sentiment, count(*) AS n FROM news GROUP BY ALL),
reactions AS (
  SELECT d.symbol, sentiment, day, any_value(n) AS n,
         arg_max(adj_close, date) FILTER (WHERE date < day) AS p0, arg_min(adj_close, date) FILTER (WHERE date > day) AS p1
  FROM days d JOIN prices p ON p.symbol = d.symbol AND p.date BETWEEN day - 10 AND day + 10
  GROUP BY d.symbol, sentiment, day)
SELECT symbol, sentiment, CAST(sum(n) AS BIGINT) AS headlines, sum(n * (p1 / p0 - 1) * 100) / sum(n) AS avg_reaction_pct,
       100.0 * sum(CASE WHEN (p1 / p0 - 1) * 100 > 0 THEN n ELSE 0 END) / sum(n) AS rise_pct
FROM reactions WHERE p0 IS NOT NULL AND p1 IS NOT NULL GROUP BY symbol, sentiment"""

MARKET_BREADTH_SQL = f"""WITH {_LEVELS_CTE},
judged AS (
  SELECT date, level, lag(level) OVER s AS before, row_number() OVER s AS n,
         avg(level) OVER (PARTITION BY symbol ORDER BY date ROWS 199 PRECEDING) AS mean,
         max(level) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING) AS highest,
         min(level) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING) AS lowest
  FROM levels WHERE symbol <> 'S&P 500' WINDOW s AS (PARTITION BY symbol ORDER BY date))
SELECT j.date, count(*) AS symbols, count(*) FILTER (WHERE j.level > before) AS rising, count(*) FILTER (WHERE j.level < before) AS falling,
       100.0 * count(*) FILTER (WHERE n >= 200 AND j.level > mean * (1 + 1e-9)) / NULLIF(count(*) FILTER (WHERE n >= 200), 0) AS above_average_pct,
       count(*) FILTER (WHERE n >= 252 AND j.level > highest) AS new_highs,
       count(*) FILTER (WHERE n >= 252 AND j.level < lowest) AS new_lows, any_value(b.level) AS index_level
FROM judged j LEFT JOIN levels b ON b.symbol = 'S&P 500' AND b.date = j.date GROUP BY j.date"""

_DAILY_SENTIMENT_CTE = f"""{SENTIMENT_CTE.rsplit('sentiment AS', 1)[0].replace('any_value(label) AS label', 'any_value(label) AS label, any_value(CAST(published_at AS DATE)) AS day')}
daily AS (
  SELECT symbol, day, count(*) AS headlines, count(*) FILTER (WHERE label = 'Positivo') AS positive,
         count(*) FILTER (WHERE label = 'Negativo') AS negative
  FROM headline_once WHERE symbol IS NOT NULL GROUP BY symbol, day)"""

DAILY_SENTIMENT_SQL = f"WITH {_DAILY_SENTIMENT_CTE} SELECT *, headlines - positive - negative AS neutral FROM daily"

PRICE_ALERTS_SQL = f"""WITH {PRICE_ROWS_CTE},{_DAILY_SENTIMENT_CTE},
bars AS (
  SELECT symbol, date, volume, adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS change
  FROM latest WHERE adj_close > 0),
judged AS (
  SELECT *, count(change) OVER w AS known, stddev_samp(change) OVER w AS spread, avg(volume) OVER w AS mean FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT j.symbol, date, change * 100 AS return_pct, change / NULLIF(spread, 0) AS move, volume / NULLIF(mean, 0) AS volume_ratio,
       COALESCE(headlines, 0) AS headlines, COALESCE(positive, 0) AS positive, COALESCE(negative, 0) AS negative
FROM judged j LEFT JOIN daily d ON d.symbol = j.symbol AND d.day = j.date
WHERE known = 60 AND (abs(change / NULLIF(spread, 0)) > 3 OR volume / NULLIF(mean, 0) > 5)"""

COMPANY_DAY_MART_SQL = f"""WITH {_LEVELS_CTE},{COMPANY_ROWS_CTE},{_DAILY_SENTIMENT_CTE},
days AS (
  SELECT symbol, date, adj_close, volume, lag(date) OVER s AS last_date, lag(adj_close) OVER s AS last_price
  FROM latest WHERE adj_close > 0 WINDOW s AS (PARTITION BY symbol ORDER BY date)),
news AS (
  SELECT d.symbol, d.date, sum(headlines) AS headlines, sum(positive) AS positive, sum(negative) AS negative
  FROM days d JOIN daily n ON n.symbol = d.symbol AND n.day <= d.date AND n.day > COALESCE(d.last_date, d.date - 1) GROUP BY d.symbol, d.date)
SELECT d.symbol, d.date, sector_name AS sector, industry_name AS industry, adj_close, volume, (adj_close / last_price - 1) * 100 AS return_pct,
       (b.level / a.level - 1) * 100 AS market_return_pct, CAST(COALESCE(headlines, 0) AS BIGINT) AS headlines,
       CAST(COALESCE(positive, 0) AS BIGINT) AS positive, CAST(COALESCE(negative, 0) AS BIGINT) AS negative
FROM days d LEFT JOIN news n ON n.symbol = d.symbol AND n.date = d.date LEFT JOIN overview_first o ON o.symbol = d.symbol
LEFT JOIN levels b ON b.symbol = 'S&P 500' AND b.date = d.date LEFT JOIN levels a ON a.symbol = 'S&P 500' AND a.date = d.last_date"""

RECOMMENDATION_PORTFOLIO_SQL = f"""WITH {_LEVELS_CTE},{RISK_ROWS_CTE},
numbered AS (SELECT *, date_trunc('month', date) AS month, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM levels),
months AS (SELECT symbol, month, arg_max(level, date) AS level, max(n) AS n FROM numbered GROUP BY symbol, month),
decision AS (
  SELECT m.symbol, CAST(m.month + INTERVAL 1 MONTH AS DATE) AS month, {_trend("CASE WHEN m.n > 1 THEN (m.level / f.level - 1) * 100 END")} AS trend,
         (m.level / y.level - 1) * 100 AS ret, esg_risk_score AS esg, (x.level / m.level - 1) * 100 AS earned
  FROM months m JOIN numbered f ON f.symbol = m.symbol AND f.n = greatest(m.n - 59, 1)
  JOIN months x ON x.symbol = m.symbol AND x.month = m.month + INTERVAL 1 MONTH
  LEFT JOIN months y ON y.symbol = m.symbol AND y.month = m.month - INTERVAL 12 MONTH
  LEFT JOIN risk_lookup r ON r.symbol = m.symbol),
held AS (
  SELECT split_part({_RECOMMENDATION}, '|', 1) AS recommendation, month, count(*) AS symbols, avg(earned) AS return_pct
  FROM decision WHERE symbol <> 'S&P 500' GROUP BY ALL)
SELECT recommendation, h.month, symbols, return_pct, b.earned AS benchmark_pct,
       100 * product(1 + return_pct / 100) OVER (PARTITION BY recommendation ORDER BY h.month) AS value
FROM held h LEFT JOIN decision b ON b.symbol = 'S&P 500' AND b.month = h.month"""

ELIGIBILITY_GAPS_SQL = f"""WITH {PROFILE_CTE},
judged AS (SELECT *, symbol IN (SELECT symbol FROM members) AS is_member FROM profile)
SELECT symbol, 'member' AS missing, company_name FROM judged WHERE NOT is_member
UNION ALL SELECT symbol, 'prices', company_name FROM judged WHERE is_member AND symbol NOT IN (SELECT symbol FROM priced)
UNION ALL SELECT symbol, 'ohlc', company_name FROM judged WHERE is_member AND symbol NOT IN (SELECT symbol FROM ohlc_complete)
UNION ALL SELECT symbol, 'name', company_name FROM judged WHERE COALESCE(company_name, '') = ''
UNION ALL SELECT symbol, 'return', company_name FROM judged WHERE annual_return IS NULL
UNION ALL SELECT symbol, 'esg', company_name FROM judged WHERE esg_risk_score IS NULL
UNION ALL SELECT symbol, 'rating', company_name FROM judged WHERE rating IS NULL
UNION ALL SELECT symbol, 'profile', NULL FROM members WHERE symbol NOT IN (SELECT symbol FROM profile)"""

LOST_VALUES_SQL = "SELECT table_name, column_name, text, count(*) AS rows FROM (" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS text FROM {table} "
    f"WHERE {_nm(c)} IS NOT NULL AND {_day(c) if c == 'date' else _num(c)} IS NULL"
    for table, columns in {
        "company_stocks": ["date", *_STOCK_COLS],
        "company_index": ["date", "sp500_index", "dividend", "earnings"],
        "company_info": ["id", "founded", "employees", "marketcap"],
        "company_reviews": ["rating"],
        "company_risk_analysis": ["full_time_employees", "controversy_score", "esg_risk_percentile", "total_esg_risk_score",
                                  "environment_risk_score", "governance_risk_score", "social_risk_score"],
    }.items()
    for c in columns
) + ") GROUP BY ALL"

EMPLOYER_SCORES_SQL = f"""WITH {COMPANY_ROWS_CTE},
review_src AS (SELECT *, row_number() OVER () AS _row FROM (SELECT DISTINCT * FROM company_reviews)),
matched AS (
  SELECT DISTINCT {_symbol('c.symbol')} AS symbol, r._row FROM review_src r
  JOIN company_rows c ON {_review_key('r.name')} = {_company_key('COALESCE(c.shortname, c.company_name)')}),
surveys AS (
  SELECT _row, unnest(['happiness', 'ratings', 'interview_experience']) AS survey, unnest([happiness, ratings, interview_experience]) AS answers
  FROM review_src),
objects AS (SELECT * FROM surveys WHERE json_valid(answers) AND json_type(TRY_CAST(answers AS JSON)) = 'OBJECT'),
aspects AS (SELECT _row, survey, answers, unnest(json_keys(answers)) AS aspect FROM objects),
scores AS (
  SELECT _row, survey, aspect, {_num('text')} AS score
  FROM (SELECT *, json_extract_string(answers, '$."' || aspect || '"') AS text FROM aspects)),
everyone AS (SELECT survey, aspect, avg(score) AS all_score FROM scores GROUP BY survey, aspect)
SELECT symbol, survey, aspect, count(*) AS reviews, avg(score) AS score, any_value(all_score) AS all_score
FROM scores JOIN matched USING (_row) JOIN everyone USING (survey, aspect) WHERE score IS NOT NULL AND symbol IS NOT NULL GROUP BY symbol, survey, aspect"""

REFERENCE_SQL = {
    "to_number": TO_NUMBER_SQL,
    "to_int_or_zero": TO_INT_OR_ZERO_SQL,
    "to_number_lenient": TO_NUMBER_LENIENT_SQL,
    "to_day": TO_DAY_SQL,
    "to_utc_day": TO_UTC_DAY_SQL,
    "symbol_key": SYMBOL_KEY_SQL,
    "review_null_sentinels": REVIEW_NULL_SENTINELS_SQL,
    "name_match_keys": NAME_MATCH_KEYS_SQL,
    "title_case": TITLE_CASE_SQL,
    "header_normalization": HEADER_NORMALIZATION_SQL,
    "latest_bar_per_day": LATEST_BAR_PER_DAY_SQL,
    "company_value_year": COMPANY_VALUE_YEAR_SQL,
    "return_direction": RETURN_DIRECTION_SQL,
    "top5_symbols": TOP5_SYMBOLS_SQL,
    "top5_industries": TOP5_INDUSTRIES_SQL,
    "top5_sectors": TOP5_SECTORS_SQL,
    "index_clean": INDEX_CLEAN_SQL,
    "price_universe": PRICE_UNIVERSE_SQL,
    "priced_symbols": PRICED_SYMBOLS_SQL,
    "index_series": INDEX_SERIES_SQL,
    "trailing_closes": TRAILING_CLOSES_SQL,
    "recent_ohlc": RECENT_OHLC_SQL,
    "price_trend": PRICE_TREND_SQL,
    "ohlc_complete_symbols": OHLC_COMPLETE_SYMBOLS_SQL,
    "aligned_dates": ALIGNED_DATES_SQL,
    "price_trend_aligned": PRICE_TREND_ALIGNED_SQL,
    "headline_sentiment_stream": HEADLINE_SENTIMENT_STREAM_SQL,
    "company_overview": COMPANY_OVERVIEW_SQL,
    "symbol_name_map": SYMBOL_NAME_MAP_SQL,
    "company_risk_lookup": COMPANY_RISK_LOOKUP_SQL,
    "esg_band": ESG_BAND_SQL,
    "company_review_rating": COMPANY_REVIEW_RATING_SQL,
    "rating_band": RATING_BAND_SQL,
    "company_profile": COMPANY_PROFILE_SQL,
    "eligible_symbols": ELIGIBLE_SYMBOLS_SQL,
    "recommend": RECOMMEND_SQL,
    "stock_report": STOCK_REPORT_SQL,
    "sentiment_report": SENTIMENT_REPORT_SQL,
    "market_report": MARKET_REPORT_SQL,
    "top_share": TOP_SHARE_SQL,
    "unnest_price_documents": UNNEST_PRICE_DOCUMENTS_SQL,
    "valid_price_cells": VALID_PRICE_CELLS_SQL,
    "split_packed_metrics": SPLIT_PACKED_METRICS_SQL,
    "benchmark_return_year": BENCHMARK_RETURN_YEAR_SQL,
    "excess_return_year": EXCESS_RETURN_YEAR_SQL,
    "match_reviews_to_companies": MATCH_REVIEWS_TO_COMPANIES_SQL,
    "build_date_dimension": BUILD_DATE_DIMENSION_SQL,
    "price_star": PRICE_STAR_SQL,
    "build_trade_date_dimension": BUILD_TRADE_DATE_DIMENSION_SQL,
    "history_star": HISTORY_STAR_SQL,
    "history_vs_daily_reconcile": HISTORY_VS_DAILY_RECONCILE_SQL,
    "company_star": COMPANY_STAR_SQL,
    "risk_star": RISK_STAR_SQL,
    "review_star": REVIEW_STAR_SQL,
    "build_dimensions": BUILD_DIMENSIONS_SQL,
    "yearly_volatility": YEARLY_VOLATILITY_SQL,
    "eligibility_gaps": ELIGIBILITY_GAPS_SQL,
    "lost_values": LOST_VALUES_SQL,
    "employer_scores": EMPLOYER_SCORES_SQL,
}
