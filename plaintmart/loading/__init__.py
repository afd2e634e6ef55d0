"""Load exports from the landing zone into the raw complaint table, and audit the results."""
