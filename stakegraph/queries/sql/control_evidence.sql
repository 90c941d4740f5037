WITH RECURSIVE
support AS (
    SELECT held.controller, src, dst, share, held.round
    FROM control holder
    JOIN stakes ON src = holder.company
    JOIN control held ON held.controller = holder.controller AND held.company = dst
    WHERE holder.round < held.round
),
evidence(source, target, src, dst, share, round) AS (
    SELECT source, target, src, dst, share, round FROM pairs JOIN support ON controller = source AND dst = target
    UNION
    SELECT source, target, s.src, s.dst, s.share, s.round
    FROM evidence e JOIN support s ON s.controller = source AND s.dst = e.src
)
SELECT * FROM evidence
