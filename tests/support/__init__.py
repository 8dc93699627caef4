"""Test data builders and independent reference implementations for computing expected job output."""
