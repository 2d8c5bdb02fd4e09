"""Extract full source tables to a landing area, with control totals to verify completeness."""
