"""End-to-end plans: the campaign, its sales-driven variant and the reports."""
