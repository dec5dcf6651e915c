-- Buckets change where the rows lie, not which of them are breaks.
-- uses: recon_positions
SELECT * FROM recon_positions
