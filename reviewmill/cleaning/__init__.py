"""Bronze to silver: repair, cast, clean, validate and deduplicate raw review rows."""
