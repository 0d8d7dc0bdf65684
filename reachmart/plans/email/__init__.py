"""Email marketing: audiences, campaigns, their monthly results, and the CSV export."""
