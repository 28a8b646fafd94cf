, days AS (SELECT DISTINCT data_ingestao::DATE AS snapshot FROM town_snapshots)
SELECT d.snapshot,
       (SELECT count(*) FROM versions v WHERE v.data_ingestao::DATE = d.snapshot)::BIGINT AS inseridos,
       (SELECT count(*) FROM versions v WHERE v.data_ingestao::DATE <= d.snapshot)::BIGINT AS total_versoes,
       (SELECT count(DISTINCT id) FROM versions v WHERE v.data_ingestao::DATE <= d.snapshot)::BIGINT AS ids_distintos
FROM days d
