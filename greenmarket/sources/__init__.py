"""Raw inputs, validated loads and the table store."""
