-- Needs binned(grp, bin_no). Gives all ten bins of every group.
score_shares AS (
    SELECT grp, wanted AS bin_no, avg((bin_no = wanted)::INT) AS share
    FROM (SELECT *, unnest(range(10)) AS wanted FROM binned) GROUP BY grp, wanted
)
