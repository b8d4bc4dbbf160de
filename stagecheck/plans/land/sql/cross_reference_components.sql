-- Ends of links with both type codes set, grouped by reachability through links in either direction.
WITH RECURSIVE ends AS (
    SELECT upper(rtrim(parent_type_code)) || '|' || CAST(parent_id AS VARCHAR) || '|'
               || CAST(coalesce(parent_tract_id, 0) AS VARCHAR) AS a,
           upper(rtrim(child_type_code)) || '|' || CAST(child_id AS VARCHAR) || '|'
               || CAST(coalesce(child_tract_id, 0) AS VARCHAR) AS b
    FROM cross_reference
    WHERE parent_type_code IS NOT NULL AND child_type_code IS NOT NULL
),
edges AS (SELECT a AS x, b AS y FROM ends UNION SELECT b, a FROM ends),
reach(node, other) AS (
    SELECT DISTINCT x, x FROM edges
    UNION
    SELECT r.node, e.y FROM reach r JOIN edges e ON r.other = e.x
)
SELECT node AS entity_key, min(other) AS component_id, count(DISTINCT other) AS component_size
FROM reach
GROUP BY node
