"""DataFrame-to-DataFrame analyses, mostly on the long (unpivoted) form."""
