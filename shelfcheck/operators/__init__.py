"""DataFrame-to-DataFrame transformations. They expect tables conformed by `shelfcheck.sources`."""
