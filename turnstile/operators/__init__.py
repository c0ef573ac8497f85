"""Reports, bulk writes and audits as DataFrame functions over `Tables`."""
