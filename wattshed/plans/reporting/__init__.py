"""Monthly consumption and solar reports, their underlying extracts and the jobs that publish them."""
