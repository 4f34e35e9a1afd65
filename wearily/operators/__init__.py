"""DataFrame transformations. They read no input paths and write no results."""
