-- The feeds of a store that has nothing but what was delivered.
-- uses: loaded_feed_totals
FROM loaded_feed_totals WHERE delivery IS NOT NULL
