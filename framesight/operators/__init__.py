"""DataFrame-to-DataFrame operators: decoding, image work, detection, reports and exports."""
