WITH RECURSIVE links AS (
    SELECT custkey, suppkey, count(DISTINCT orderkey) AS weight
    FROM dss_order JOIN dss_lineitem USING (orderkey)
    WHERE custkey IS NOT NULL AND suppkey IS NOT NULL
    GROUP BY ALL
),
edges(party_type, party_key, partner_type, partner_key, share) AS (
    SELECT 'customer', custkey, 'supplier', suppkey, weight / sum(weight) OVER (PARTITION BY custkey)
    FROM links
    UNION ALL
    SELECT 'supplier', suppkey, 'customer', custkey, weight / sum(weight) OVER (PARTITION BY suppkey)
    FROM links
),
scores(iteration, party_type, party_key, partners, parties, score) AS (
    SELECT 0, party_type, party_key, count(*), count(*) OVER (), 1 / count(*) OVER ()
    FROM edges
    GROUP BY party_type, party_key
    UNION ALL
    SELECT iteration + 1, partner_type, partner_key, count(*), parties,
           0.15 / parties + 0.85 * sum(score * share)
    FROM scores JOIN edges USING (party_type, party_key)
    WHERE iteration < 10
    GROUP BY iteration, partner_type, partner_key, parties
)
SELECT party_type, party_key, partners, score FROM scores WHERE iteration = 10
