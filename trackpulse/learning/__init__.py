"""Models for posts and tracks: matching, classification, regression and audio feature maps."""
