"""DuckDB reference queries for the exploration tables."""

from firstday.plans.exploration import NUMERIC_COLUMNS
from firstday.plans.features_sql import EVENT_FEATURE_TABLE, IS_COMPLETE
from firstday.plans.preparation_sql import ACTIVE_PANEL, ASSET_WINDOW, SELECT_EVENTS

_TRAIN_EVENTS = f"SELECT * FROM ({EVENT_FEATURE_TABLE}) WHERE split = 'train'"


def _unpivot_sql(query: str, columns: tuple[str, ...]) -> str:
    """Build SQL that unpivots events to one row per event and column, keeping nulls."""
    values = ", ".join(f"CAST({name} AS DOUBLE)" for name in columns)
    return f"SELECT file_no, line_no, unnest({list(columns)}) AS name, unnest([{values}]) AS v FROM ({query})"


def _correlation_sql(from_clause: str) -> str:
    return f"""
    SELECT a.name AS col_a, b.name AS col_b, count(a.v + b.v) AS n_rows, count(*) AS n_events,
        CASE WHEN min(a.v + 0 * b.v) < max(a.v + 0 * b.v) AND min(b.v + 0 * a.v) < max(b.v + 0 * a.v)
             THEN corr(a.v, b.v) END AS r
    FROM {from_clause} GROUP BY a.name, b.name"""


_NUMERIC_CELLS = f"""
train AS MATERIALIZED ({_TRAIN_EVENTS}),
cells AS MATERIALIZED ({_unpivot_sql("FROM train", NUMERIC_COLUMNS)})
"""

CORRELATION_PAIRWISE = f"""
WITH {_NUMERIC_CELLS},
pairs AS (SELECT *, unnest({list(NUMERIC_COLUMNS)}) AS col_b FROM (SELECT unnest({list(NUMERIC_COLUMNS)}) AS col_a))
SELECT col_a, col_b, coalesce(n_rows, 0) AS n_rows, r
FROM pairs LEFT JOIN ({_correlation_sql("cells a JOIN cells b USING (file_no, line_no)")}) USING (col_a, col_b)
"""

_TOP_CORRELATED_SELECT = f"""
SELECT col_a AS column_name, CAST(row_number() OVER (ORDER BY round(r, 13) DESC, col_a) AS INT) AS rank_no, r
FROM ({_correlation_sql("cells a JOIN cells b USING (file_no, line_no) WHERE b.name = 'target'")})
WHERE r IS NOT NULL QUALIFY rank_no <= 20
"""

TOP_CORRELATED = f"WITH {_NUMERIC_CELLS} {_TOP_CORRELATED_SELECT}"

CORRELATION_DENSE = f"""
WITH {_NUMERIC_CELLS},
kept AS (SELECT * FROM cells SEMI JOIN (FROM train WHERE {IS_COMPLETE}) USING (file_no, line_no)
         WHERE name IN (SELECT column_name FROM ({_TOP_CORRELATED_SELECT})))
SELECT col_a, col_b, CASE WHEN n_rows = n_events THEN r END AS r
FROM ({_correlation_sql("kept a JOIN kept b USING (file_no, line_no)")})
"""

_BINNED = """
shapes AS (
    SELECT name, count(*) AS n, min(v) AS lo, max(v) AS hi,
        2 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / pow(count(*), 1 / 3) AS h,
        CAST(CASE WHEN lo = hi THEN 1 WHEN h = 0 THEN least(floor(sqrt(n)), 50)
                  ELSE least(ceil((hi - lo) / h), 50) END AS INT) AS b
    FROM cells GROUP BY name),
binned AS (
    SELECT *, CAST(CASE WHEN lo = hi THEN 0 ELSE least(floor(b * (v - lo) / (hi - lo)), b - 1) END AS INT) AS bin_no
    FROM cells JOIN shapes USING (name))
"""

_HISTOGRAM = f"""
WITH {_BINNED},
counts AS (SELECT name, bin_no, count(*) AS found FROM binned GROUP BY name, bin_no)
SELECT name AS column_name, bin_no, lo + bin_no * (hi - lo) / b AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / b AS bin_high, coalesce(found, 0) AS n_rows,
    n_rows / nullif(n * (hi - lo) / b, 0) AS density
FROM (SELECT *, CAST(unnest(range(b)) AS INT) AS bin_no FROM shapes) LEFT JOIN counts USING (name, bin_no)
"""

_DENSITY = """
WITH
shapes AS (SELECT name, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
           FROM cells GROUP BY name HAVING lo < hi),
points AS (SELECT *, lo - 3 * h + point_no * (hi - lo + 6 * h) / 99 AS x
           FROM (SELECT *, CAST(unnest(range(100)) AS INT) AS point_no FROM shapes))
SELECT name AS column_name, point_no, x, h AS bandwidth,
    avg(exp(-pow((x - v) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density
FROM points JOIN cells USING (name) GROUP BY name, point_no, x, h
"""

_VAR22_CELLS = f"cells AS MATERIALIZED (FROM ({_unpivot_sql(_TRAIN_EVENTS, ('var22', 'log_var22'))}) WHERE v IS NOT NULL)"
VALUE_HISTOGRAM = f"WITH {_VAR22_CELLS} FROM ({_HISTOGRAM})"
DENSITY_CURVE = f"WITH {_VAR22_CELLS} FROM ({_DENSITY})"

_LABELLED_EVENTS = (
    f"FROM ({SELECT_EVENTS}) WHERE split = 'train' AND target IS NOT NULL"
)

PAIR_DISTRIBUTION = f"""
WITH cells AS MATERIALIZED ({_unpivot_sql(_LABELLED_EVENTS, ("target", "target_1"))}), {_BINNED}
SELECT x.name AS x_column, y.name AS y_column, x.bin_no AS x_bin, y.bin_no AS y_bin, count(*) AS n_rows
FROM binned x JOIN binned y USING (file_no, line_no) GROUP BY ALL
"""


def _scatter_sql(column: str) -> str:
    return f"""
WITH points AS (
    SELECT {column} AS x, target AS y, min(x) OVER () AS x_lo, max(x) OVER () - min(x) OVER () AS x_span,
        min(target) OVER () AS y_lo, max(target) OVER () - min(target) OVER () AS y_span
    FROM plotted WHERE {column} IS NOT NULL AND target IS NOT NULL),
binned AS (
    SELECT *, CAST(CASE WHEN x_span = 0 THEN 0 ELSE least(floor(50 * (x - x_lo) / x_span), 49) END AS INT) AS x_bin,
        CAST(CASE WHEN y_span = 0 THEN 0 ELSE least(floor(50 * (y - y_lo) / y_span), 49) END AS INT) AS y_bin
    FROM points)
SELECT x_bin, y_bin, x_lo + x_bin * x_span / 50 AS x_low, y_lo + y_bin * y_span / 50 AS y_low, count(*) AS n_rows
FROM binned GROUP BY ALL
"""


SCATTER_GRID = f"WITH plotted AS ({ACTIVE_PANEL}) FROM ({_scatter_sql('var7')})"

_DOUBLE_COLUMNS = (
    *(f"var{number}" for number in (1, 2, 3, 4, 5, 6, 7, 8, 9, 15, 22, 23)),
    "target",
)
_SCATTERS = " UNION ALL ".join(
    f"SELECT 'scatter', '{x}', 'target', * FROM ({_scatter_sql(x)})"
    for x in _DOUBLE_COLUMNS[:-1]
)

COLUMN_PLOT_REPORT = f"""
WITH plotted AS MATERIALIZED ({ACTIVE_PANEL}),
cells AS MATERIALIZED (
    FROM ({_unpivot_sql(_TRAIN_EVENTS, (*_DOUBLE_COLUMNS, *(f"log_{name}" for name in _DOUBLE_COLUMNS)))}) WHERE v IS NOT NULL),
edges AS (WITH {_BINNED} SELECT *, lo + bin_no * (hi - lo) / b AS edge FROM binned WHERE name IN {_DOUBLE_COLUMNS})
SELECT 'histogram' AS plot, column_name AS x_column, '' AS y_column, bin_no AS x_no, 0 AS y_no, bin_low AS x,
    CAST(NULL AS DOUBLE) AS y, density AS value
FROM ({_HISTOGRAM})
UNION ALL SELECT 'density', column_name, '', point_no, 0, x, NULL, density FROM ({_DENSITY})
UNION ALL {_SCATTERS}
UNION ALL SELECT 'pair', x.name, y.name, x.bin_no, y.bin_no, x.edge, y.edge, count(*)
FROM edges x JOIN edges y USING (file_no, line_no) WHERE x.name != y.name GROUP BY ALL
"""

MAINTENANCE_UPLIFT = f"""
SELECT var27, count(*) AS n_events, count(DISTINCT asset_id) AS n_assets, avg(before) AS mean_before,
    avg(target) AS mean_after, median(target / before) AS median_ratio
FROM (SELECT *, lag(target) OVER ({ASSET_WINDOW}) AS before FROM ({ACTIVE_PANEL}))
WHERE reading_date < DATE '2017-01-01' AND var16 = 1 AND var27 IS NOT NULL AND target > 0 AND before > 0
GROUP BY var27
"""
