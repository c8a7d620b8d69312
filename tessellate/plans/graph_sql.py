"""Reference statements in DuckDB's SQL dialect for the graph jobs, used to check them.

Five-round propagation is unrolled into five synchronous steps; components use a recursive
reachability query that only follows links towards larger ids.
"""

# Characters trimmed from link lines: space, tab and CR.
_LT = "' ' || chr(9) || chr(13)"
_FIELD = r"[ \t\r]*[+-]?[0-9]+[ \t\r]*"

ADJACENCY_SQL = f"""
link_body AS (SELECT line_id, regexp_replace(trim(value, {_LT}), ',$', '') AS body FROM link_lines),
link_ids AS (
  SELECT line_id, list_transform(string_split(body, ','), lambda x: TRY_CAST(trim(x, {_LT}) AS BIGINT)) AS ids
  FROM link_body WHERE regexp_full_match(body, '{_FIELD}(,{_FIELD})*')
),
adjacency AS (
  SELECT line_id, ids[1] AS vertex_id, ids[2:] AS neighbors FROM link_ids
  WHERE len(list_filter(ids, lambda x: x IS NULL)) = 0
),
edges AS (SELECT vertex_id AS src, unnest(neighbors) AS dst FROM adjacency),
vertices AS (
  SELECT id, bool_or(own) AS has_line, CAST(sum(CASE WHEN own THEN 1 ELSE 0 END) AS BIGINT) AS n_lines
  FROM (SELECT vertex_id AS id, true AS own FROM adjacency UNION ALL SELECT dst, false FROM edges)
  GROUP BY id
),
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst)"""

ADJACENCY_READ_SQL = f"WITH {ADJACENCY_SQL} SELECT line_id, vertex_id, neighbors FROM adjacency"

GRAPH_EDGES_SQL = f"WITH {ADJACENCY_SQL} SELECT src, dst FROM edges"

BUILD_GRAPH_SQL = f"WITH {ADJACENCY_SQL} SELECT id AS vertex_id, n_lines, has_line FROM vertices"

AGGREGATE_MESSAGES_SQL = f"""WITH {ADJACENCY_SQL}
SELECT dst AS vertex_id, min(src) AS min_src, count(*) AS n_msgs FROM edges GROUP BY dst"""


def _rounds(n: int) -> str:
    steps = ["l0 AS (SELECT id, CASE WHEN has_line THEN id END AS label, has_line FROM vertices)"]
    for r in range(1, n + 1):
        steps.append(
            f"""l{r} AS (
  SELECT v.id, coalesce(least(v.label, m.lab), v.label, m.lab) AS label, v.has_line
  FROM l{r - 1} v LEFT JOIN (
    SELECT e.dst, min(l.label) AS lab FROM edges e JOIN l{r - 1} l ON l.id = e.src GROUP BY e.dst
  ) m ON m.dst = v.id)"""
        )
    return ",\n".join(steps)


MIN_LABEL_5_SQL = f"""WITH {ADJACENCY_SQL},
{_rounds(5)}
SELECT id AS vertex_id, label, has_line FROM l5"""

MIN_LABEL_DANGLING_DROP_SQL = f"""WITH {ADJACENCY_SQL},
{_rounds(5)}
SELECT id AS vertex_id, label FROM l5 WHERE has_line"""

MIN_LABEL_DANGLING_ZERO_SQL = f"""WITH {ADJACENCY_SQL},
{_rounds(5)}
SELECT id AS vertex_id, CASE WHEN has_line THEN label ELSE 0 END AS label FROM l5"""

COMPONENT_SIZES_SQL = f"""WITH {ADJACENCY_SQL},
{_rounds(5)}
SELECT label, count(*) AS size FROM l5 GROUP BY label"""

COMPONENTS_SQL = f"""{ADJACENCY_SQL},
both_ways AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reach AS (
  WITH RECURSIVE r(id, label) AS (
    SELECT id, id FROM vertices
    UNION
    SELECT b.dst, r.label FROM r JOIN both_ways b ON b.src = r.id WHERE r.label < b.dst
  )
  SELECT id, min(label) AS label FROM r GROUP BY id
)"""

CONNECTED_COMPONENTS_SQL = f"WITH {COMPONENTS_SQL} SELECT id AS vertex_id, label FROM reach"

COMPONENTS_STREAM_SQL = CONNECTED_COMPONENTS_SQL

COMPONENT_SIZE_DISTRIBUTION_SQL = f"""WITH {COMPONENTS_SQL},
sizes AS (SELECT label, count(*) AS size FROM reach GROUP BY label)
SELECT size, count(*) AS n_components FROM sizes GROUP BY size"""

LARGEST_COMPONENTS_SQL = f"""WITH {COMPONENTS_SQL},
sizes AS (SELECT label, count(*) AS size FROM reach GROUP BY label),
pairs AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links),
link_counts AS (SELECT r.label, count(*) AS n_links FROM pairs p JOIN reach r ON r.id = p.a GROUP BY r.label)
SELECT CAST(row_number() OVER (ORDER BY size DESC, label) AS INTEGER) AS rank, s.label, s.size,
       coalesce(l.n_links, 0) AS n_links
FROM sizes s LEFT JOIN link_counts l USING (label) QUALIFY rank <= 10"""

VERTEX_DEGREES_SQL = f"""WITH {ADJACENCY_SQL}
SELECT v.id AS vertex_id,
       (SELECT count(*) FROM links l WHERE l.src = v.id) AS out_degree,
       (SELECT count(*) FROM links l WHERE l.dst = v.id) AS in_degree
FROM vertices v"""

IN_DEGREE_HISTOGRAM_SQL = f"""WITH {ADJACENCY_SQL},
deg AS (SELECT v.id, count(l.src) AS in_degree FROM vertices v LEFT JOIN links l ON l.dst = v.id GROUP BY v.id)
SELECT in_degree, count(*) AS n_vertices FROM deg GROUP BY in_degree"""

DANGLING_VERTICES_SQL = f"""WITH {ADJACENCY_SQL}
SELECT v.id AS vertex_id, count(DISTINCT e.src) FILTER (WHERE e.src <> v.id) AS n_sources
FROM vertices v JOIN edges e ON e.dst = v.id WHERE NOT v.has_line GROUP BY v.id"""

EDGE_RECIPROCITY_SQL = f"""WITH {ADJACENCY_SQL}
SELECT count(*) AS n_edges,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM links r WHERE r.src = l.dst AND r.dst = l.src)) AS n_mutual,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (
         WHERE EXISTS (SELECT 1 FROM links r WHERE r.src = l.dst AND r.dst = l.src)) / count(*) END AS share
FROM links l"""

GRAPH_INGEST_SQL = f"WITH {ADJACENCY_SQL} SELECT src, dst FROM links"

TRIANGLE_COUNTS_SQL = f"""WITH {ADJACENCY_SQL},
both_ways AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
degrees AS (SELECT src AS id, count(*) AS degree FROM both_ways GROUP BY src),
corners AS (
  SELECT x.src AS id, count(*) AS n FROM both_ways x JOIN both_ways y ON x.src = y.src AND x.dst < y.dst
  JOIN both_ways z ON z.src = x.dst AND z.dst = y.dst GROUP BY x.src
)
SELECT v.id AS vertex_id, coalesce(degree, 0) AS degree, coalesce(n, 0) AS n_triangles,
       CASE WHEN degree >= 2 THEN coalesce(n, 0) / (degree * (degree - 1) / 2) END AS clustering
FROM vertices v LEFT JOIN degrees d ON d.id = v.id LEFT JOIN corners c ON c.id = v.id"""
