"""Change detection between exports, and how reliably fingerprints detect those changes."""
