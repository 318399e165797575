"""Writers: file formats, layouts for pruning and lookups, and databases."""
