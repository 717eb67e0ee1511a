"""DataFrame-to-DataFrame operators over long-format tables keyed by symbol and date."""
