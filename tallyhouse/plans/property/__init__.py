"""Loading, cleaning, auditing and analysing recorded property sales."""
