"""Check SQL (DuckDB dialect) stating what each link-graph query returns, over ``link_lines`` and
``node_vectors``. The rank iteration is written out as one common table expression per step, with the stop rule
applied over the per-step convergence rows.
"""

_GRAPH = r"""
stripped AS (SELECT regexp_replace(line, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t FROM link_lines),
tok AS (SELECT t, regexp_split_to_array(t, '[ \t\n\r\f\x0B]+') AS parts FROM stripped
        WHERE t <> '' AND NOT starts_with(t, '#')),
edges AS (
  SELECT TRY_CAST(parts[1] AS BIGINT) AS src, TRY_CAST(parts[2] AS BIGINT) AS dst FROM tok
  WHERE len(parts) = 2 AND regexp_full_match(parts[1], '[0-9]+') AND regexp_full_match(parts[2], '[0-9]+')
    AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL),
common AS (SELECT len(embedding) AS l FROM node_vectors WHERE embedding IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, l LIMIT 1),
pages AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges UNION SELECT node FROM node_vectors),
validated AS (
  SELECT p.node, CAST(len(v.embedding) AS INTEGER) AS n_values,
    CASE WHEN v.node IS NULL THEN 'missing'
         WHEN v.embedding IS NULL OR len(list_filter(v.embedding, lambda x: x IS NULL)) > 0 THEN 'null'
         WHEN len(v.embedding) <> (SELECT l FROM common) THEN 'bad_length'
         WHEN len(list_filter(v.embedding, lambda x: x <> 0)) = 0 THEN 'zero'
         ELSE 'ok' END AS status,
    v.embedding
  FROM pages p LEFT JOIN node_vectors v ON p.node = v.node),
ok AS (SELECT node, embedding AS e, list_sum(list_transform(embedding, lambda x: x * x)) AS sq
       FROM validated WHERE status = 'ok'),
pairs AS (SELECT src, dst, count(*) AS multiplicity FROM edges GROUP BY src, dst),
sim AS (
  SELECT p.src, p.dst, list_dot_product(s.e, d.e) / sqrt(s.sq * d.sq) AS similarity, p.multiplicity
  FROM pairs p JOIN ok s ON p.src = s.node JOIN ok d ON p.dst = d.node),
w AS (SELECT sim.*, o.out_degree FROM sim
      JOIN (SELECT src, sum(multiplicity) AS out_degree FROM sim GROUP BY src) o ON sim.src = o.src),
nodes AS (SELECT src AS node FROM sim UNION SELECT dst FROM sim),
r0 AS (SELECT DISTINCT src AS node, CAST(1.0 AS DOUBLE) AS rank FROM sim)
"""


def _step(k: int, rounded: bool) -> str:
    raw = "0.15 + 0.85 * coalesce(c.s, 0.0)"
    value = f"CAST(printf('%.2f', {raw}) AS DOUBLE)" if rounded else raw
    return f"""r{k} AS (
  SELECT n.node, {value} AS rank
  FROM nodes n LEFT JOIN (
    SELECT w.dst, sum(w.multiplicity * p.rank * w.similarity / w.out_degree) AS s
    FROM w JOIN r{k - 1} p ON p.node = w.src GROUP BY w.dst) c ON c.dst = n.node),
log{k} AS (
  SELECT {k} AS iteration, count(*) FILTER (WHERE abs(coalesce(o.rank, 1.0) - n.rank) < 0.5) AS n_stable,
         count(*) AS n_total
  FROM r{k} n LEFT JOIN r{k - 1} o ON n.node = o.node)"""


def rank_iteration_sql(result: str, steps: int = 100, rounded: bool = True) -> str:
    """SQL for ``result`` in ('ranks', 'log') of a rank iteration of at most ``steps`` steps with tolerance 0.5."""
    ctes = ",\n".join(_step(k, rounded) for k in range(1, steps + 1))
    logs = "\nUNION ALL ".join(f"SELECT * FROM log{k}" for k in range(1, steps + 1))
    ranks = "\nUNION ALL ".join(f"SELECT {k} AS iteration, node, rank FROM r{k}" for k in range(1, steps + 1))
    head = f"""WITH {_GRAPH}, {ctes},
logs AS ({logs}),
final AS (SELECT coalesce(min(iteration) FILTER (WHERE n_stable = n_total), {steps}) AS k FROM logs)"""
    if result == "log":
        return f"{head}\nSELECT iteration, n_stable, n_total FROM logs WHERE iteration <= (SELECT k FROM final)"
    return f"""{head},
all_ranks AS ({ranks})
SELECT node, rank, CAST(iteration AS INTEGER) AS iteration FROM all_ranks WHERE iteration = (SELECT k FROM final)"""


PARSE_LINK_LINES = f"WITH {_GRAPH} SELECT src, dst FROM edges"

LINK_ADJACENCY_LISTS = f"""WITH {_GRAPH}
SELECT src, list_sort(list(dst)) AS dsts, count(*) AS out_degree FROM edges GROUP BY src"""

ADJACENCY_TEXT_LINES = f"""WITH {_GRAPH}
SELECT src, CAST(src AS VARCHAR) || '$[' || array_to_string(list_sort(list(dst)), ', ') || ']' AS line
FROM edges GROUP BY src"""

VALIDATE_NODE_VECTORS = f"WITH {_GRAPH} SELECT node, n_values, status FROM validated"

EDGE_COSINE_SIMILARITY = f"WITH {_GRAPH} SELECT src, dst, similarity, multiplicity FROM sim"

INITIAL_RANKS = f"WITH {_GRAPH} SELECT node, rank FROM r0"

RANK_CONTRIBUTIONS = f"""WITH {_GRAPH}
SELECT w.dst, w.src, w.multiplicity * r0.rank * w.similarity / w.out_degree AS contribution
FROM w JOIN r0 ON r0.node = w.src"""

NODES_WITHOUT_INLINKS = f"""WITH {_GRAPH}
SELECT node FROM r0 WHERE node NOT IN (SELECT dst FROM sim)"""

PAGERANK_STEP = f"WITH {_GRAPH}, {_step(1, True)} SELECT node, rank FROM r1"

RANK_CONVERGENCE_CHECK = f"""WITH {_GRAPH}, {_step(1, True)}
SELECT n_stable, n_total, n_stable = n_total AS converged FROM log1"""

RANK_TEXT_LINES = f"""WITH ranks AS ({rank_iteration_sql("ranks")})
SELECT node, CAST(node AS VARCHAR) || ',' || printf('%.2f', rank) AS line FROM ranks"""

RANK_DELTA_REPORT = f"""WITH final AS ({rank_iteration_sql("ranks")}), first AS ({PAGERANK_STEP})
SELECT f.node, s.rank AS first_rank, f.rank AS final_rank, f.rank - s.rank AS change, f.iteration
FROM final f JOIN first s ON f.node = s.node"""

SUGGEST_PAGE_LINKS = f"""WITH {_GRAPH},
candidates AS (
  SELECT a.src, b.dst, count(*) AS n_between FROM sim a JOIN sim b ON a.dst = b.src
  WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM sim l WHERE l.src = a.src AND l.dst = b.dst) GROUP BY a.src, b.dst),
scored AS (
  SELECT c.src, c.dst, c.n_between, round(list_dot_product(s.e, d.e) / sqrt(s.sq * d.sq), 6) AS similarity
  FROM candidates c JOIN ok s ON c.src = s.node JOIN ok d ON c.dst = d.node),
ranked AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY similarity DESC, dst) AS position FROM scored)
SELECT src, position, dst, similarity, n_between FROM ranked WHERE position <= 5"""
