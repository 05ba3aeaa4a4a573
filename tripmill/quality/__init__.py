"""Data quality audits, profiling and monitoring for the records that curation removes, flags and retains."""
