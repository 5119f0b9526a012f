"""DataFrame-to-DataFrame operators over readings and their reference tables."""
