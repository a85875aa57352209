"""The star schema: five dimensions, the listen fact table, the wide view and the jobs that maintain them."""
