-- The central register.
lots AS (
    SELECT src, dst, share FROM holdings WHERE src <> dst AND share BETWEEN 0 AND 1
),
stakes AS (
    SELECT src, dst, sum(share)::DECIMAL(18, 9) AS share FROM lots GROUP BY src, dst
),
ids AS (
    SELECT src AS id FROM stakes UNION SELECT dst FROM stakes
),
watched AS (
    SELECT DISTINCT id FROM watchlist WHERE id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT source, target FROM control_questions WHERE source <> target
),
profiles AS (
    SELECT id,
           coalesce(sum(share), 0)::DECIMAL(18, 9) AS in_share,
           coalesce(max(share), 0)::DECIMAL(18, 9) AS max_share,
           id IN (SELECT src FROM stakes) AS has_holdings
    FROM ids LEFT JOIN stakes ON dst = id
    GROUP BY id
),
marks AS (
    SELECT id,
           CASE WHEN id IN (SELECT id FROM watched) THEN 'X'
                WHEN NOT has_holdings OR in_share <= 0.5 THEN 'R'
                WHEN max_share > 0.5 THEN 'D'
                ELSE 'K' END AS mark
    FROM profiles
),
spelled_stakes AS (
    SELECT src, dst, regexp_replace(share::VARCHAR, '(\.\d+?)0*$', '\1') AS share FROM stakes
),

-- Every company's group, itself included, and the heads of groups.
control(controller, company, round) USING KEY (controller, company) AS (
    SELECT id, id, 0 FROM ids
    UNION ALL
    SELECT m.controller, s.dst, max(m.round) + 1
    FROM recurring.control m
    JOIN stakes s ON s.src = m.company
    ANTI JOIN recurring.control k ON k.controller = m.controller AND k.company = s.dst
    GROUP BY m.controller, s.dst
    HAVING sum(s.share) > 0.5
),
positions AS (
    SELECT controller, dst AS company, sum(share)::DECIMAL(18, 9) AS pooled_share, count(*) AS holders
    FROM control JOIN stakes ON src = company
    GROUP BY controller, dst
),
verdicts AS (
    SELECT question_id, source, target, asked_at, source = target OR company IS NOT NULL AS controls
    FROM control_questions LEFT JOIN control ON controller = source AND company = target
),
head_members AS (
    SELECT controller AS head, company AS id
    FROM control
    WHERE controller NOT IN (
        SELECT above.company
        FROM control above
        LEFT JOIN control back ON back.controller = above.company AND back.company = above.controller
        WHERE back.company IS NULL OR above.controller < above.company)
),
heads AS (
    SELECT id, min(head) AS head, count(*) AS head_count FROM head_members GROUP BY id
),

-- The sites' typed rows and raw lines.
usable_rows AS (
    SELECT * FROM site_rows WHERE src <> dst AND share BETWEEN 0 AND 1 AND kind IN ('N', 'V', 'I')
),
site_stakes AS (
    SELECT site, src, dst, sum(share)::DECIMAL(18, 9) AS share FROM usable_rows WHERE kind <> 'I' GROUP BY ALL
),
site_protected AS (
    SELECT site, dst AS id FROM usable_rows WHERE kind <> 'N' OR dst IN (SELECT id FROM watched)
    UNION
    SELECT site, src FROM usable_rows WHERE src IN (SELECT id FROM watched)
),
site_marks AS (
    SELECT site, id,
           CASE WHEN count(p.id) > 0 THEN 'X'
                WHEN count(share) = count(*) OR coalesce(sum(share), 0) <= 0.5 THEN 'R'
                WHEN max(share) > 0.5 THEN 'D'
                ELSE 'K' END AS mark
    FROM (SELECT site, dst AS id, share FROM site_stakes UNION ALL SELECT site, src, NULL FROM site_stakes)
    LEFT JOIN site_protected p USING (site, id)
    GROUP BY site, id
),
twins AS (
    SELECT src, dst, share, count(*) FILTER (kind = 'V') AS v_rows, count(*) FILTER (kind = 'I') AS i_rows
    FROM usable_rows
    WHERE kind <> 'N'
    GROUP BY ALL
),
parsed_lines AS (
    SELECT site, line, src, dst, share, kind,
           CASE WHEN len(f) <> 4 THEN 'fields'
                WHEN src IS NULL OR dst IS NULL THEN 'id'
                WHEN NOT regexp_full_match(f[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'share'
                WHEN share IS NULL OR share NOT BETWEEN 0 AND 1 THEN 'range'
                WHEN kind NOT IN ('N', 'V', 'I') THEN 'kind' END AS reason
    FROM (
        SELECT site, line, string_split(line, ',') AS f,
               if(regexp_full_match(f[1], '[+-]?\d+'), TRY_CAST(f[1] AS BIGINT), NULL) AS src,
               if(regexp_full_match(f[2], '[+-]?\d+'), TRY_CAST(f[2] AS BIGINT), NULL) AS dst,
               TRY_CAST(TRY_CAST(f[3] AS DECIMAL(38, 9)) AS DECIMAL(18, 9)) AS share,
               left(f[4], 1) AS kind
        FROM site_lines)
),

-- Filings and the stakes that they lead to.
changes AS (
    SELECT DISTINCT src, dst, share, effective_at, filing_id
    FROM stake_filings
    WHERE src <> dst AND share BETWEEN 0 AND 1 AND effective_at IS NOT NULL
    UNION ALL
    SELECT src, dst, share, NULL, NULL FROM stakes
),
spans AS (
    SELECT *, lead(effective_at) OVER pair AS replaced_at,
           coalesce(lag(share) OVER pair, 0)::DECIMAL(18, 9) AS old_share
    FROM changes
    WINDOW pair AS (PARTITION BY src, dst ORDER BY effective_at NULLS FIRST, filing_id)
),
closing_stakes AS (
    SELECT src, dst, share, filing_id FROM spans WHERE replaced_at IS NULL AND share > 0
),
closing_control(controller, company) USING KEY (controller, company) AS (
    SELECT DISTINCT src, src FROM closing_stakes
    UNION ALL
    SELECT m.controller, s.dst
    FROM recurring.closing_control m
    JOIN closing_stakes s ON s.src = m.company
    ANTI JOIN recurring.closing_control k ON k.controller = m.controller AND k.company = s.dst
    GROUP BY m.controller, s.dst
    HAVING sum(s.share) > 0.5
),

-- The stakes after every step of four reductions: of the register and of each site, with and without pruning.
graphs AS (
    SELECT {input: input, site: site, pruning: unnest([true, false])} AS graph, src, dst, share
    FROM (SELECT 'register' AS input, '' AS site, * FROM stakes UNION ALL SELECT 'sites', * FROM site_stakes)
),
graph_protected AS (
    SELECT {input: input, site: site, pruning: unnest([true, false])} AS graph, id
    FROM (SELECT 'register' AS input, '' AS site, id FROM watched UNION ALL SELECT 'sites', * FROM site_protected)
),
reductions(graph, step, src, dst, share) AS (
    SELECT graph, 0, src, dst, share FROM graphs
    UNION ALL (
        WITH RECURSIVE
        unprotected AS (
            SELECT graph, id, arg_max(holder, share) AS parent,
                   graph.pruning AND (count(holder) = count(*) OR coalesce(sum(share), 0) <= 0.5) AS removable,
                   max(share) > 0.5 AND sum(share) - max(share) <= 0.5 AS foldable
            FROM (SELECT graph, dst AS id, src AS holder, share FROM reductions
                  UNION ALL SELECT graph, src, NULL, NULL FROM reductions)
            ANTI JOIN graph_protected USING (graph, id)
            GROUP BY graph, id),
        pruned AS (SELECT graph, id FROM unprotected WHERE removable),
        parents AS (SELECT graph, id, parent FROM unprotected ANTI JOIN pruned USING (graph) WHERE foldable),
        ancestors(graph, id, ancestor) AS (
            SELECT * FROM parents
            UNION
            SELECT a.graph, a.id, p.parent FROM ancestors a JOIN parents p ON p.graph = a.graph AND p.id = a.ancestor),
        folded AS (
            SELECT a.graph, a.id, min(a.ancestor) AS top
            FROM ancestors a
            LEFT JOIN parents p ON p.graph = a.graph AND p.id = a.ancestor
            LEFT JOIN ancestors c ON c.graph = a.graph AND c.id = a.ancestor AND c.ancestor = a.ancestor
            WHERE p.id IS NULL OR c.id IS NOT NULL
            GROUP BY a.graph, a.id
            HAVING top <> a.id),
        removed AS (SELECT graph, id FROM pruned UNION ALL SELECT graph, id FROM folded)
        SELECT r.graph, r.step + 1, coalesce(f.top, r.src) AS holder, r.dst, sum(r.share)::DECIMAL(18, 9)
        FROM reductions r
        SEMI JOIN removed changed ON changed.graph = r.graph
        ANTI JOIN removed gone ON gone.graph = r.graph AND gone.id = r.dst
        ANTI JOIN pruned ON pruned.graph = r.graph AND pruned.id = r.src
        LEFT JOIN folded f ON f.graph = r.graph AND f.id = r.src
        WHERE holder <> r.dst
        GROUP BY ALL)
),
-- The companies at every step, and the phase of the step that follows, if any.
reduction_companies AS (
    SELECT graph, step, id, arg_max(holder, share) AS parent,
           count(p.id) = 0 AND graph.pruning
               AND (count(holder) = count(*) OR coalesce(sum(share), 0) <= 0.5) AS removable,
           count(p.id) = 0 AND coalesce(max(share) > 0.5 AND sum(share) - max(share) <= 0.5, false) AS foldable
    FROM (SELECT graph, step, dst AS id, src AS holder, share FROM reductions
          UNION ALL SELECT graph, step, src, NULL, NULL FROM reductions)
    LEFT JOIN graph_protected p USING (graph, id)
    GROUP BY graph, step, id
),
reduction_steps AS (
    SELECT graph, step, count(*) AS companies,
           CASE WHEN bool_or(removable) THEN 'prune' WHEN bool_or(foldable) THEN 'contract' END AS next_phase
    FROM reduction_companies
    GROUP BY graph, step
),
removals AS (
    WITH RECURSIVE
    candidates AS (
        SELECT graph, step, next_phase, id, parent
        FROM reduction_companies JOIN reduction_steps USING (graph, step)
        WHERE graph.pruning AND if(next_phase = 'prune', removable, foldable)),
    ancestors(graph, step, id, ancestor) AS (
        SELECT graph, step, id, parent FROM candidates WHERE next_phase = 'contract'
        UNION
        SELECT a.graph, a.step, a.id, c.parent
        FROM ancestors a JOIN candidates c ON c.graph = a.graph AND c.step = a.step AND c.id = a.ancestor),
    cycle_tops AS (SELECT graph, step, id FROM ancestors GROUP BY graph, step, id HAVING min(ancestor) = id)
    SELECT graph.input, graph.site, step + 1 AS step, next_phase AS phase, id
    FROM candidates ANTI JOIN cycle_tops USING (graph, step, id)
),
reduced AS (
    SELECT graph.input, graph.pruning, graph.site, src, dst, share
    FROM reductions JOIN reduction_steps USING (graph, step)
    WHERE next_phase IS NULL
),
pruning AS (
    SELECT step, next_phase, src, dst, share
    FROM reductions JOIN reduction_steps USING (graph, step)
    WHERE graph.input = 'register' AND graph.pruning
    QUALIFY step <= coalesce(min(step) FILTER (next_phase = 'contract') OVER (), step)
)
