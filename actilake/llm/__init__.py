"""Text jobs for preparing training corpora: filtering, de-duplication, scoring and packing."""
