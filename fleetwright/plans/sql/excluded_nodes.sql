SELECT cluster_tag, node_id, availability_zone, by_id, by_zone FROM {{node_exclusions}} WHERE by_id OR by_zone
