"""DataFrame operators of the segmentation workflow."""
