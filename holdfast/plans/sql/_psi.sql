sum((greatest(share, 0.0001) - greatest(baseline_share, 0.0001))
    * ln(greatest(share, 0.0001) / greatest(baseline_share, 0.0001)))
