"""Similar-course recommendations: text features, neighbour lists and list maintenance."""
