WITH RECURSIVE joint(pact_id, company, is_member) USING KEY (pact_id, company) AS (
    SELECT DISTINCT pact_id, member_id, true FROM voting_pacts WHERE member_id IS NOT NULL
    UNION ALL
    SELECT m.pact_id, s.dst, false
    FROM recurring.joint m
    JOIN stakes s ON s.src = m.company
    ANTI JOIN recurring.joint k ON k.pact_id = m.pact_id AND k.company = s.dst
    GROUP BY m.pact_id, s.dst
    HAVING sum(s.share) > 0.5
),
alone AS (
    SELECT DISTINCT pact_id, company FROM voting_pacts JOIN control ON controller = member_id
)
SELECT pact_id, company, alone.company IS NULL AS joint_only
FROM joint LEFT JOIN alone USING (pact_id, company)
WHERE NOT is_member
