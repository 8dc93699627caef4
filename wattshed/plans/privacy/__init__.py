"""Protect individual customers in published figures through pooling, suppression and disclosure checks."""
