"""The play stream and the recommendations it keeps current."""
