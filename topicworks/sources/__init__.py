"""Topic readers and result writers that are safe under retries and crashes."""
