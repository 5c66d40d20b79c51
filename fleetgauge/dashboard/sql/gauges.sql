-- Mean health, CPU and memory of the worst servers, with text and colour.
-- Uses: worst_servers
SELECT
  kpi, kpi_value, printf('%.2f', kpi_value) || if(kpi = 'health', '', '%') AS display_text,
  CASE
    WHEN kpi_value >= 80 THEN if(kpi = 'health', 'green', 'red')
    WHEN kpi_value >= 50 THEN 'orange'
    WHEN kpi_value < 50 THEN if(kpi = 'health', 'red', 'green')
  END AS band
FROM (
  SELECT kpi, avg(measure) AS kpi_value
  FROM (
    SELECT
      unnest(['health', 'cpu', 'memory']) AS kpi,
      unnest([server_health_score, avg_daily_cpu, avg_daily_memory]) AS measure
    FROM worst_servers
  )
  GROUP BY ALL
)
