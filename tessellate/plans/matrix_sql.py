"""Reference statements in DuckDB's SQL dialect for the matrix jobs, used to check them."""

# Characters trimmed from cell fields: space, tab and CR.
_LT = "' ' || chr(9) || chr(13)"
_SCI = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

CELLS_SQL = f"""
cell_parts AS (
  SELECT line_id, matrix, string_split(regexp_replace(value, ',$', ''), ',') AS parts FROM cell_lines
),
cell_fields AS (
  SELECT line_id, matrix, trim(parts[1], {_LT}) AS it, trim(parts[2], {_LT}) AS jt, trim(parts[3], {_LT}) AS vt,
         len(parts) AS nf
  FROM cell_parts
),
cells AS (
  SELECT line_id, matrix, CAST(it AS BIGINT) AS i, CAST(jt AS BIGINT) AS j, CAST(vt AS DOUBLE) AS v
  FROM cell_fields
  WHERE nf = 3 AND regexp_full_match(it, '[0-9]+') AND regexp_full_match(jt, '[0-9]+')
    AND regexp_full_match(vt, {_SCI}) AND isfinite(TRY_CAST(vt AS DOUBLE))
),
resolved AS (SELECT matrix, i, j, arg_max(v, line_id) AS v FROM cells GROUP BY matrix, i, j)"""

COO_READ_SQL = f"WITH {CELLS_SQL} SELECT line_id, matrix, i, j, v FROM cells"

COO_REPEATED_CELLS_SQL = f"""WITH {CELLS_SQL}
SELECT matrix, i, j, count(*) AS n_lines, count(DISTINCT v) AS n_values, arg_max(v, line_id) AS last_v
FROM cells GROUP BY matrix, i, j HAVING count(*) >= 2"""

MATRIX_INGEST_SQL = f"WITH {CELLS_SQL} SELECT matrix, i, j, v FROM resolved"

MATRIX_ADD_SQL = f"""WITH {CELLS_SQL}
SELECT i, j, sum(v) AS v FROM resolved WHERE matrix IN ('M', 'N') GROUP BY i, j"""

MATRIX_ADD_STREAM_SQL = MATRIX_ADD_SQL

MATRIX_ADD_INNER_SQL = f"""WITH {CELLS_SQL},
blocks AS (SELECT matrix, i // 100 AS bi, j // 100 AS bj FROM resolved WHERE matrix IN ('M', 'N')),
shared AS (SELECT bi, bj FROM blocks GROUP BY bi, bj HAVING count(DISTINCT matrix) = 2)
SELECT i, j, sum(v) AS v FROM resolved r JOIN shared s ON r.i // 100 = s.bi AND r.j // 100 = s.bj
WHERE matrix IN ('M', 'N') GROUP BY i, j"""

BLOCKS_ROUNDTRIP_SQL = f"WITH {CELLS_SQL} SELECT i, j, v FROM resolved WHERE matrix = 'M' AND v <> 0"

BLOCK_DENSITY_SQL = f"""WITH {CELLS_SQL}
SELECT matrix, i // 100 AS block_i, j // 100 AS block_j, count(*) AS n_cells, count(*) / 10000 AS density,
       sum(v) AS total
FROM resolved GROUP BY 1, 2, 3"""

MATRIX_STATS_SQL = f"""WITH {CELLS_SQL}
SELECT matrix, count(*) AS n_cells, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols, min(v) AS min_v, max(v) AS max_v,
       sum(v) AS sum_v, sqrt(sum(v * v)) AS norm
FROM resolved GROUP BY matrix"""

MATRIX_MULTIPLY_SQL = f"""WITH {CELLS_SQL}
SELECT m.j AS i, n.j AS j, sum(m.v * n.v) AS v
FROM resolved m JOIN resolved n ON m.i = n.i WHERE m.matrix = 'M' AND n.matrix = 'N' GROUP BY m.j, n.j"""
