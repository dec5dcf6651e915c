-- While no break is resolved, the stored tables give the figures of the BI model.
-- uses: bi_star_view
SELECT * FROM bi_star_view
