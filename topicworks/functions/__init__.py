"""Column expressions for JSON payloads, text lines and UTC timestamps."""
