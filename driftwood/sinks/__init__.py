"""Writers for topics, text files, databases and analytical tables."""
