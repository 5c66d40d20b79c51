-- Each server's three most similar peers, from the cosines of all pairs.
-- Uses: hourly_cpu_means
WITH residuals AS (
  SELECT *, hourly_cpu - avg(hourly_cpu) OVER (PARTITION BY server_id, hour(hour_start)) AS residual
  FROM hourly_cpu_means
),
norms AS (
  SELECT server_id, sqrt(sum(residual * residual)) AS norm
  FROM residuals
  GROUP BY ALL
  HAVING count(*) >= 72 AND max(abs(residual)) > 0.000001
),
products AS (
  SELECT own.server_id, peer.server_id AS peer_id, sum(own.residual * peer.residual) AS product
  FROM residuals AS own JOIN residuals AS peer USING (hour_start)
  GROUP BY ALL
),
pairs AS (
  SELECT own.server_id, peer.server_id AS peer_id, coalesce(product, 0) / own.norm / peer.norm AS similarity
  FROM norms AS own
  JOIN norms AS peer ON own.server_id != peer.server_id
  LEFT JOIN products ON products.server_id = own.server_id AND products.peer_id = peer.server_id
)
SELECT
  server_id, row_number() OVER (PARTITION BY server_id ORDER BY round(similarity, 9) DESC, peer_id) AS position,
  peer_id, similarity
FROM pairs
QUALIFY position <= 3
