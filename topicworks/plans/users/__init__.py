"""User-level views across orders, accounts, profiles and colours."""
