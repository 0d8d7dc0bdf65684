"""Outreach campaigns: invitations, messages and replies."""
