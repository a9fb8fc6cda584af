"""DataFrame-to-DataFrame operators: snapshots, the master table, KPIs, reports and flags."""
