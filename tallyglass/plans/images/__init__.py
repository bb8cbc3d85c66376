"""Plans for handwritten digit images and other array data, stored as one array per row."""
