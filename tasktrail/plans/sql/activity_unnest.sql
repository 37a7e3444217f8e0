{{activity_events}}
