WITH RECURSIVE
parties AS (
    SELECT d.*, unnest([buyer, seller]) AS party
    FROM proposed_deals d JOIN stakes s ON s.src = seller AND s.dst = company
    WHERE buyer <> seller AND buyer <> company AND d.share > 0 AND d.share <= s.share
),
afterwards(deal_id, party, company) USING KEY (deal_id, party, company) AS (
    SELECT deal_id, party, party FROM parties
    UNION ALL
    SELECT o.deal_id, o.party, o.dst
    FROM (
        SELECT m.deal_id, m.party, s.dst, s.share FROM recurring.afterwards m JOIN stakes s ON s.src = m.company
        UNION ALL
        SELECT m.deal_id, m.party, p.company, if(m.company = p.buyer, p.share, -p.share)
        FROM recurring.afterwards m JOIN parties p ON p.deal_id = m.deal_id AND p.party = m.party
        WHERE m.company IN (p.buyer, p.seller)) o
    ANTI JOIN recurring.afterwards k ON k.deal_id = o.deal_id AND k.party = o.party AND k.company = o.dst
    GROUP BY o.deal_id, o.party, o.dst
    HAVING sum(o.share) > 0.5
)
SELECT deal_id, party, company AS affected, min(effect) AS effect
FROM (
    SELECT deal_id, party, company, 'gained' AS effect FROM afterwards
    UNION ALL
    SELECT deal_id, party, control.company, 'lost' FROM parties JOIN control ON controller = party)
WHERE company <> party
GROUP BY deal_id, party, company
HAVING count(*) = 1
