"""Write-path jobs that validate, load, publish, summarise, merge and back up snapshots."""
