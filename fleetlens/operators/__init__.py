"""DataFrame-to-DataFrame operators over topic messages, clean readings and stored documents."""
