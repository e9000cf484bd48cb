"""Settings shared by the file-fed streams."""

# A file stream ignores files older than this relative to the newest file
# it has seen. Late deliveries for old years are normal here, so the
# window is long enough that no landed file is ever skipped.
KEEP_FILES_FOR = "36500d"
