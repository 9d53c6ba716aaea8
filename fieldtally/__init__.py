"""Import, summarise, query and export snapshots of wildlife sightings with Apache Spark."""
