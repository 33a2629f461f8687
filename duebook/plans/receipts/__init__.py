"""Receipt reports: payment eligibility, collection patterns and reconciliation."""
