"""Status documents, the daily report pack, rollups, the dashboard and the BI model."""
